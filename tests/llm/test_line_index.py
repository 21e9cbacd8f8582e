import numpy as np

from skyledger.llm.cuckoo_filter import CuckooFilter
from skyledger.llm.line_index import LineIndex, line_key

SHARED, OTHER = "a line that is long enough", "another line of some length"


def test_filter_counts_and_forgets():
    rng = np.random.default_rng(3)
    high, low = rng.integers(-2**63, 2**63 - 1, (2, 20_000))
    known = CuckooFilter()
    for part in np.array_split(np.arange(10_000), 7):
        known.add(high[part], low[part])
    known.add(high[:500], low[:500])
    counts = known.count(high, low)
    assert (counts[:500] >= 2).all() and (counts[500:10_000] >= 1).all()
    assert (counts[10_000:] > 0).mean() < 0.01
    copy = CuckooFilter(known.to_bytes())
    copy.remove(high[:10_000], low[:10_000])
    copy.remove(high[:500], low[:500])
    assert not any(table.any() for table in copy.tables)


def kept_by_brute_force(rows):
    """The lines each document keeps when the smallest id keeps what several hold."""
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line_key(line), set()).add(doc)
    return sorted((doc, "\n".join(line for line in (text or "").split("\n")
                                  if line_key(line) is None or min(holders[line_key(line)]) == doc)) for doc, text in rows)


def kept(index, df):
    return sorted((r["row"]["doc_id"], r["kept"]) for r in index.without_repeats(df).collect())


def test_added_and_removed_documents(spark, scratch):
    rows = [(1, f"{SHARED}\nshort\nfirst"), (2, f"  {SHARED.upper()}\t\nshort\n{OTHER}"), (3, f"{OTHER}\n{SHARED}\n{OTHER}"),
            (4, None), (5, ""), (6, "only here, never elsewhere"), (6, "only here, never elsewhere")]
    df = spark.createDataFrame([(d, t, "clashing") for d, t in rows], "doc_id long, text string, kept string")
    index = LineIndex(spark, scratch + "/lines")
    index.add(df.where("doc_id in (2, 4)"))
    assert kept(index, df.where("doc_id = 2")) == [(2, rows[1][1])]
    index.add(df.where("doc_id not in (2, 4)"))
    assert kept(index, df) == kept_by_brute_force(rows)
    index.remove(df.where("doc_id = 1"))
    rest = [r for r in rows if r[0] != 1]
    assert kept(index, df.where("doc_id != 1")) == kept_by_brute_force(rest)
    index.remove(df.where("doc_id = 2"))
    rest = [r for r in rest if r[0] != 2]
    assert kept(index, df.where("doc_id > 2")) == kept_by_brute_force(rest)
    assert index.shared_lines().count() == 0
    index.add(df.where("doc_id < 3"))
    assert kept(index, df) == kept_by_brute_force(rows)


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    index = LineIndex(spark, scratch + "/lines")
    index.add(df)
    assert kept(index, df) == []


def test_very_common_line(spark, scratch):
    rows = [(i, f"{SHARED}\nline number {i} of its own") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    index = LineIndex(spark, scratch + "/lines")
    index.add(df)
    assert kept(index, df) == kept_by_brute_force(rows)
