"""Wide-column cell operations against a Python model of the store."""

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.operators import cells

puts = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "r10"]), st.sampled_from(["info", "stats"]),
              st.sampled_from(["age", "name", "tag_a", "click"]), st.sampled_from(["", "5", "50", "7", "Kari", "KA"]),
              st.integers(1, 6)),
    min_size=1, max_size=30,
)


def _store(rows):
    best = {}
    for r, f, q, v, ts in rows:
        cur = best.get((r, f, q))
        if cur is None or (ts, v) > (cur[1], cur[0]):
            best[(r, f, q)] = (v, ts)
    return best


SCHEMA = "row_key string, family string, qualifier string, value string, ts long"


@settings(max_examples=20, deadline=None)
@given(puts, puts)
def test_fold_and_upsert_match_model(spark, first, second):
    state_rows = [(r, f, q, v, ts) for r, f, q, v, ts in first]
    store = cells.current_cells(spark.createDataFrame(state_rows, SCHEMA))
    model = _store(state_rows)
    assert {(x.row_key, x.family, x.qualifier): (x.value, x.ts) for x in store.collect()} == model
    batch = spark.createDataFrame(second, SCHEMA)
    merged = {(x.row_key, x.family, x.qualifier): (x.value, x.ts) for x in cells.upsert_cells(store, batch).collect()}
    expected = dict(model)
    for key, (v, ts) in _store(second).items():
        if key not in expected or ts >= expected[key][1]:
            expected[key] = (v, ts)
    assert merged == expected


@settings(max_examples=20, deadline=None)
@given(puts)
def test_row_selection_matches_model(spark, rows):
    store_model = _store(rows)
    store = cells.current_cells(spark.createDataFrame(rows, SCHEMA))
    conds = [("info", "age", ">", "50"), ("stats", "tag_a", "!=", "KA"), ("info", "name", "contains", "ka")]

    def passes(row, op_all):
        verdicts = []
        for fam, qual, op, text in conds:
            cell = store_model.get((row, fam, qual))
            if cell is None:
                verdicts.append(True)
                continue
            v = cell[0]
            verdicts.append({">": v.encode() > text.encode(), "!=": v != text, "contains": text.lower() in v.lower()}[op])
        return all(verdicts) if op_all else any(verdicts)

    rows_all = {r for r, _, _ in store_model if passes(r, True)}
    got = {x.row_key for x in cells.select_rows(store, conds, "all").collect()}
    assert got == rows_all
    rows_any = {r for r, _, _ in store_model if passes(r, False)}
    assert {x.row_key for x in cells.select_rows(store, conds, "any").collect()} == rows_any


def test_scan_delete_get(spark):
    rows = [("r1", "info", "age", "5", 1), ("r2", "info", "age", "6", 1), ("r2", "info", "click", "x", 1),
            ("r3", "stats", "tag_a", "y", 2), ("r10", "info", "name", "z", 3)]
    store = cells.current_cells(spark.createDataFrame(rows, SCHEMA))
    scanned = [(x.pos, x.row_key, x.qualifier) for x in cells.scan_cells(store, "r10", "r3").orderBy("pos").collect()]
    assert scanned == [(1, "r10", "name"), (2, "r2", "age"), (3, "r2", "click")]
    keys = spark.createDataFrame([("r2",), ("r2",), ("nope",)], "row_key string")
    assert sorted(x.row_key for x in cells.delete_rows(store, keys).collect()) == ["r1", "r10", "r3"]
    coords = spark.createDataFrame([("r2", "info", "click")], "row_key string, family string, qualifier string")
    assert len(cells.delete_cells(store, coords).collect()) == 4
    assert sorted(x.qualifier for x in cells.get_rows(store, keys).collect()) == ["age", "click"]
    assert [x.value for x in cells.get_cells(store, keys, "info", "age").collect()] == ["6"]
    assert sorted(x.qualifier for x in cells.select_qualifiers(store, ["tag_", "cl"]).collect()) == ["click", "tag_a"]
    assert {x.row_key for x in cells.select_row_keys(store, "0$").collect()} == {"r10"}
