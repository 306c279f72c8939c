"""SQL builders for per-row id-to-name lookup tables, sorted once so that every lookup is a binary search.

Spark's map lookups and `array_position` are linear scans, so a document with many products and ids takes quadratic time.
"""


def build_lookup_sql(ids: str, names: str) -> str:
    """Return SQL that builds a lookup from two parallel arrays. Null ids are dropped; duplicate ids keep their order."""
    pairs = f"zip_with({ids}, {names}, (id, name) -> struct(id AS id, name AS name))"
    entries = f"transform({pairs}, (entry, place) -> struct(entry.id, place AS place, entry.name))"
    steps = "transform(sequence(int(log2(array_size(sorted) + 1)), 0, -1), power -> shiftleft(1, power))"
    return f"""transform(array(sort_array(filter({entries}, entry -> entry.id IS NOT NULL))),
        sorted -> struct(sorted.id AS ids, sorted.name AS names, {steps} AS steps))[0]"""


def lookup_name_sql(lookup: str, target_id: str, default: str) -> str:
    """Return SQL for the first name matching `target_id` in `lookup`, or the string `default` if there is no match."""
    return _search_sql(lookup, target_id, f"{lookup}.names[below]", f"'{default}'")


def contains_id_sql(lookup: str, target_id: str) -> str:
    """Return SQL that checks whether `lookup` contains `target_id`."""
    return _search_sql(lookup, target_id, "true", "false")


def first_entries_sql(lookup: str) -> str:
    """Return SQL that deduplicates `lookup` by id, keeping the `id` and `name` of each first entry."""
    entries = f"zip_with({lookup}.ids, {lookup}.names, (id, name) -> struct(id AS id, name AS name))"
    return f"filter({entries}, (entry, place) -> NOT entry.id <=> get({lookup}.ids, place - 1))"


def _search_sql(lookup: str, target_id: str, found_sql: str, missing_sql: str) -> str:
    """Return SQL for a binary search. `found_sql` may reference `below`, the number of entries with a lower id."""
    return f"""transform(array({target_id}), wanted -> aggregate({lookup}.steps, 0,
        (below, step) -> IF(get({lookup}.ids, below + step - 1) < wanted, below + step, below),
        below -> IF(get({lookup}.ids, below) = wanted, {found_sql}, {missing_sql})))[0]"""
