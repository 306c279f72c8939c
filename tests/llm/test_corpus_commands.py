"""End-to-end tests for the corpus CLI commands, using custom column names."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm.cli import main
from shelfwatch.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE
from tests.llm.corpora import make_corpus, random_text

STORY = random_text(60, 1)
OTHER_STORY = random_text(60, 2)


@pytest.fixture
def commands_on(spark, tmp_path):
    """Return a factory that writes texts to a table and returns a function to run a command on it and collect the output."""

    def make_runner(texts, **columns):
        docs_path = str(tmp_path / "docs")
        output_path = str(tmp_path / "output")
        make_corpus(spark, texts, **columns).withColumnsRenamed(
            {"doc_id": "page_id", "text": "body"}
        ).write.parquet(docs_path)

        def run(command, *options):
            args = [
                command,
                "--docs",
                docs_path,
                "--id-column",
                "page_id",
                "--text-column",
                "body",
                *map(str, options),
            ]
            if command.startswith("fit-"):
                return main(args)
            main([*args, "--output", output_path])
            return sorted(spark.read.parquet(output_path).collect())

        return run

    return make_runner


def test_fit_and_apply_language_model(commands_on, tmp_path):
    run = commands_on(
        ["the old house", "το παλιό σπίτι", "old house", None],
        lang=["en", "el", None, None],
    )
    run("fit-language", "--model", tmp_path / "model")
    assert [
        row.lang_pred for row in run("language", "--model", tmp_path / "model")
    ] == ["en", "el", "en", "und"]


def test_fit_and_apply_toxicity_model(spark, commands_on, tmp_path):
    # Use a made-up word as a placeholder for toxic language.
    run = commands_on(
        [random_text(12, seed, 50) + " grobnik" * (seed % 2) for seed in range(60)]
    )
    spark.range(60).selectExpr("id AS page_id", "id % 2 AS toxic").write.parquet(
        str(tmp_path / "labels")
    )
    run("fit-toxicity", "--labels", tmp_path / "labels", "--model", tmp_path / "model")
    assert [
        row.score >= 0.5 for row in run("toxicity", "--model", tmp_path / "model")
    ] == [False, True] * 30


def test_perplexity(commands_on, tmp_path):
    run = commands_on(["a b"])
    run("fit-katz", "--order", 1, "--model", tmp_path / "model")
    # Probability mass is split equally between the two words, the end token and out-of-vocabulary words.
    assert [row.perplexity for row in run("katz", "--model", tmp_path / "model")] == [
        pytest.approx(4)
    ]


def test_quality(commands_on):
    rows = commands_on(
        [
            "A plain sentence of more than ten words is good enough to stay.",
            "Far too short",
        ]
    )("quality")
    assert [row.rejected_by for row in rows] == [None, "too_short"]


def test_boilerplate_groups_by_url_host(commands_on):
    urls = [
        "https://WWW.shop.example/a",
        "http://shop.example:80/b?c",
        "https://blog.example/",
        "not a url",
        None,
    ]
    run = commands_on([*(f"Menu\npage {index}" for index in range(4)), None], url=urls)
    rows = run("boilerplate", "--url-column", "url", "--min-pages", 2)
    assert [row.clean_text for row in rows] == [
        "page 0",
        "page 1",
        "Menu\npage 2",
        "Menu\npage 3",
        None,
    ]


def test_join(commands_on):
    run = commands_on([STORY, OTHER_STORY, f"{STORY} more", STORY])
    assert run("join", "--result", "link-counts") == [(0, 2), (1, 0), (2, 2), (3, 2)]


def test_dedup(commands_on):
    assert commands_on([STORY, OTHER_STORY, f"{STORY} more"])("dedup") == [
        (0, STORY),
        (1, OTHER_STORY),
    ]


def test_passages(commands_on):
    rows = commands_on([STORY, f"{OTHER_STORY} {STORY}"])("passages")
    assert [row.clean_text.strip() for row in rows] == [STORY, OTHER_STORY]


def test_decontaminate(spark, commands_on, tmp_path):
    make_corpus(spark, ["what is the answer"]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark")
    )
    run = commands_on(["So: What is the answer?", "No question."])
    rows = run(
        "decontaminate", "--benchmark", tmp_path / "benchmark", "--remove", "spans"
    )
    assert rows == [(0, "So: ?"), (1, "No question.")]


def test_shard(commands_on):
    rows = commands_on(list("abcdef"))("shard", "--shards", 3)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(3) for slot in range(2)
    ]


def test_pack(commands_on):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    (sequence,) = commands_on(["A short text."])(
        "pack", "--tokenizer", tokenizer_path, "--end-id", 1, "--sequence-tokens", 16
    )
    token_ids = (
        Tokenizer.from_file(tokenizer_path)
        .encode("A short text.", add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == token_ids + [1] * (
        16 - len(token_ids)
    )


def test_fit_and_apply_whitening(spark, tmp_path):
    embeddings_path, model_path, output_path = (
        str(tmp_path / name) for name in ("embeddings", "model", "output")
    )
    spark.sql(
        "VALUES (0, array(1F, 7F)), (1, array(3F, 7F)), (2, NULL) AS rows(id, v)"
    ).write.parquet(embeddings_path)
    main(
        [
            "fit-whitening",
            "--docs",
            embeddings_path,
            "--vector-column",
            "v",
            "--model",
            model_path,
        ]
    )
    main(
        [
            "whiten",
            "--docs",
            embeddings_path,
            "--vector-column",
            "v",
            "--model",
            model_path,
            "--output",
            output_path,
        ]
    )
    assert [
        row.whitened for row in sorted(spark.read.parquet(output_path).collect())
    ] == [[-1.0], [1.0], None]


def test_mix(spark, commands_on, tmp_path):
    spark.sql(
        "VALUES ('books', 2), ('web', 1) AS weights(source, weight)"
    ).write.parquet(str(tmp_path / "weights"))
    run = commands_on(["two words"] * 6, site=["books"] * 2 + ["web"] * 4)
    rows = run(
        "mix",
        "--weights",
        tmp_path / "weights",
        "--source-column",
        "site",
        "--budget",
        1,
    )
    assert [(row.site, row.copy) for row in rows] == [
        ("books", 0),
        ("books", 1),
    ] * 2 + [("web", 0)] * 2


def test_spelling(commands_on):
    rows = commands_on(["Separate " * 20, "seperate, seperate"])("spelling")
    assert [(row.word, row.root) for row in rows] == [
        ("separate", "separate"),
        ("seperate", "separate"),
    ]
