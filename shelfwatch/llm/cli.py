"""The corpus command line. Each command reads a Parquet table of documents, and writes a new table or model."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwatch.llm import (
    boilerplate,
    jaccard,
    katz,
    language,
    mixing,
    model_files,
    packing,
    spelling,
    toxicity,
    whitening,
)
from shelfwatch.llm.decontamination import decontaminate
from shelfwatch.llm.frames import write_table
from shelfwatch.llm.passages import PassageRules, remove_repeated_passages
from shelfwatch.llm.quality import evaluate_quality
from shelfwatch.llm.sharding import assign_shards, write_shards
from shelfwatch.llm.tokens import tokenize_into_pieces
from shelfwatch.session import build_session

JOIN_RESULTS = {
    "groups": jaccard.JaccardJoin.groups,
    "pairs": jaccard.JaccardJoin.pairs,
    "link-counts": jaccard.JaccardJoin.link_counts,
}


def _column_options(args: Namespace) -> dict[str, str]:
    return {"id_column": args.id_column, "text_column": args.text_column}


def _fit_language(docs: DataFrame, args: Namespace) -> None:
    """Learn to tell apart the languages that a column names."""
    model = language.fit_language_model(docs, args.label_column, args.text_column)
    model_files.save_language_model(docs.sparkSession, model, args.model)


def _language(docs: DataFrame, args: Namespace) -> None:
    """Add each document's language, and whether it is ambiguous."""
    model = model_files.load_language_model(docs.sparkSession, args.model)
    write_table(language.identify_languages(docs, model, args.text_column), args.output)


def _fit_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Learn what makes a sentence offend, from a table that labels whole documents 0 or 1 by id."""
    labels = docs.sparkSession.read.parquet(args.labels)
    model = toxicity.fit_toxicity_model(
        docs, labels, args.label_column, **_column_options(args)
    )
    model_files.save_toxicity_model(docs.sparkSession, model, args.model)


def _toxicity(docs: DataFrame, args: Namespace) -> None:
    """Add each document's toxicity and its offending sentences."""
    model = model_files.load_toxicity_model(docs.sparkSession, args.model)
    write_table(toxicity.score_toxicity(docs, model, args.text_column), args.output)


def _fit_katz(docs: DataFrame, args: Namespace) -> None:
    """Count the n-grams of a Katz backoff model."""
    model_files.save_katz_model(
        docs.sparkSession,
        katz.fit_katz_model(docs, args.order, **_column_options(args)),
        args.model,
    )


def _katz(docs: DataFrame, args: Namespace) -> None:
    """Give each document's log probability and perplexity."""
    scores = katz.score_texts(
        docs,
        model_files.load_katz_model(docs.sparkSession, args.model),
        **_column_options(args)
    )
    write_table(
        scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens"))),
        args.output,
    )


def _quality(docs: DataFrame, args: Namespace) -> None:
    """Add whether each document passes the quality rules, and which one rejects it."""
    write_table(evaluate_quality(docs, text_column=args.text_column), args.output)


def _boilerplate(docs: DataFrame, args: Namespace) -> None:
    """Add each text without the lines that many pages of its host share."""
    host = (
        boilerplate.url_host(args.url_column) if args.url_column else args.host_column
    )
    write_table(
        boilerplate.strip_boilerplate(
            docs, host, args.ratio, args.min_pages, args.text_column
        ),
        args.output,
    )


def _join(docs: DataFrame, args: Namespace) -> None:
    """Report the groups, pairs or link counts of the documents that are similar."""
    join = jaccard.JaccardJoin.of(docs, args.threshold, **_column_options(args))
    write_table(JOIN_RESULTS[args.result](join).drop("row_key"), args.output)


def _dedup(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of exact and near copies."""
    write_table(
        jaccard.drop_near_duplicates(
            docs, threshold=args.threshold, **_column_options(args)
        ),
        args.output,
    )


def _passages(docs: DataFrame, args: Namespace) -> None:
    """Add each text without the passages that an earlier document holds too."""
    write_table(
        remove_repeated_passages(
            docs, PassageRules(min_words=args.min_words), **_column_options(args)
        ),
        args.output,
    )


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Remove the documents, or only the spans, that quote a benchmark."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    write_table(
        decontaminate(docs, benchmark, args.remove, args.text_column), args.output
    )


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle the documents into shards of nearly equal bytes."""
    write_shards(assign_shards(docs, args.shards, **_column_options(args)), args.output)


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the documents, and pack them into training sequences that are padded with the end id."""
    pieces = tokenize_into_pieces(
        docs, args.sequence_tokens, args.end_id, args.tokenizer, **_column_options(args)
    )
    packed = packing.pack_pieces(pieces, args.sequence_tokens)
    write_table(
        packing.assemble_sequences(packed, args.end_id, args.sequence_tokens),
        args.output,
    )


def _fit_whitening(rows: DataFrame, args: Namespace) -> None:
    """Find the principal components of the distinct vectors of a table of embeddings."""
    vectors = whitening.distinct_vectors(
        rows, whitening.to_fixed_point(args.vector_column, args.scale)
    )
    model = whitening.fit_whitening(vectors, components=args.components)
    model_files.save_whitening(rows.sparkSession, model, args.scale, args.model)


def _whiten(rows: DataFrame, args: Namespace) -> None:
    """Add each embedding's whitened coordinates."""
    model, scale = model_files.load_whitening(rows.sparkSession, args.model)
    write_table(
        whitening.whiten(
            rows, model, whitening.to_fixed_point(args.vector_column, scale)
        ),
        args.output,
    )


def _mix(docs: DataFrame, args: Namespace) -> None:
    """Repeat and drop documents so that the sources have the shares that a table of source and weight gives them."""
    weights = docs.sparkSession.read.parquet(args.weights)
    size = args.size_column or mixing.word_count(args.text_column)
    mixed = mixing.mix_sources(
        docs, weights, args.budget, args.max_copies, size, args.source_column
    )
    write_table(mixing.explode_copies(mixed), args.output)


def _spelling(docs: DataFrame, args: Namespace) -> None:
    """List the corpus's words, each with the usual form that it is a variant of."""
    runs = spelling.extract_words(docs, args.min_length, args.text_column)
    words = spelling.count_words(runs, args.min_length, args.min_count)
    write_table(spelling.group_spellings(words, args.ratio), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all corpus commands."""
    parser = argparse.ArgumentParser(prog="shelfwatch.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[DataFrame, Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        options = commands.add_parser(
            run.__name__.lstrip("_").replace("_", "-"),
            help=summary,
            description=summary,
        )
        options.set_defaults(run=run)
        for path in ("--docs", *paths):
            options.add_argument(path, required=True, metavar="PATH")
        options.add_argument("--id-column", default="doc_id")
        options.add_argument("--text-column", default="text")
        return options

    command(_fit_language, "--model").add_argument("--label-column", default="lang")
    command(_language, "--model", "--output")
    command(_fit_toxicity, "--labels", "--model").add_argument(
        "--label-column", default="toxic"
    )
    command(_toxicity, "--model", "--output")
    command(_fit_katz, "--model").add_argument("--order", type=int, default=katz.ORDER)
    command(_katz, "--model", "--output")
    command(_quality, "--output")

    options = command(_boilerplate, "--output")
    options.add_argument("--ratio", type=float, default=boilerplate.BOILERPLATE_RATIO)
    options.add_argument("--min-pages", type=int, default=boilerplate.MIN_PAGES)
    host = options.add_mutually_exclusive_group()
    host.add_argument("--host-column", default="source")
    host.add_argument("--url-column", help="take the host from the URLs in this column")

    options = command(_join, "--output")
    options.add_argument("--threshold", type=float, default=jaccard.THRESHOLD)
    options.add_argument("--result", choices=JOIN_RESULTS, default="groups")
    command(_dedup, "--output").add_argument(
        "--threshold", type=float, default=jaccard.THRESHOLD
    )
    command(_passages, "--output").add_argument(
        "--min-words", type=int, default=PassageRules().min_words
    )

    options = command(_decontaminate, "--benchmark", "--output")
    options.add_argument(
        "--remove", choices=("documents", "spans"), default="documents"
    )
    command(_shard, "--output").add_argument("--shards", type=int, required=True)

    options = command(_pack, "--tokenizer", "--output")
    options.add_argument(
        "--end-id", type=int, required=True, help="the token that ends a document"
    )
    options.add_argument("--sequence-tokens", type=int, default=packing.SEQUENCE_TOKENS)

    fit = command(_fit_whitening, "--model")
    apply = command(_whiten, "--model", "--output")
    for options in (fit, apply):
        options.add_argument("--vector-column", default="embedding")
    fit.add_argument("--components", type=int, default=whitening.COMPONENTS)
    fit.add_argument(
        "--scale",
        type=float,
        default=1 << 20,
        help="entries are taken in steps of one over this",
    )

    options = command(_mix, "--weights", "--output")
    options.add_argument("--source-column", default="source")
    options.add_argument("--size-column", help="token counts; default: count the words")
    options.add_argument(
        "--budget",
        type=float,
        default=mixing.BUDGET,
        help="the mix's size over the corpus's",
    )
    options.add_argument("--max-copies", type=int, default=mixing.MAX_COPIES)

    options = command(_spelling, "--output")
    options.add_argument("--min-length", type=int, default=spelling.MIN_LENGTH)
    options.add_argument("--min-count", type=int, default=spelling.MIN_COUNT)
    options.add_argument("--ratio", type=float, default=spelling.FORM_RATIO)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = build_parser().parse_args(argv)
    args.run(build_session().read.parquet(args.docs), args)
