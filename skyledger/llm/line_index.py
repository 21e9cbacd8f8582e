"""Reversible removal of lines that several documents hold.

An index keeps one reference for every line of every document it was given. Sums
of references are exact counts, so a document can be taken out again: lines that
it alone shared come back to the others. Before the references are counted, cuckoo
filters, one per shard of the lines' digests, say which lines more than one
document may hold; only these are looked up. Each filter holds a line once while
one document has it and twice while several do.

A line's key is the line without ASCII white space at its ends and with A to Z in
lower case. Keys of fewer than ten characters are never removed. Of the documents
that hold a key, the one with the smallest id keeps its lines.

Null and empty texts are one empty line. Rows with equal ids are one document; a
row without an id counts as the last document. An empty table stays empty. Other
columns are kept in ``row``, whatever their names.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.cuckoo_filter import CuckooFilter

LEAST_CHARACTERS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Lines per filter that a new index plans for.
LINES_A_SHARD = 1 << 18
#: Lines held by more than this share of all references are at most as many as its inverse, and are broadcast.
HEAVY_SHARE = 1e-4

KEY = ["high", "low"]
REFERENCES = "high long, low long, document long, change int"
FILTERS = "shard long, tables array<binary>"
NO_ID = (1 << 63) - 1


def line_key(line: str) -> bytes | None:
    """The digest under which a line is counted, or None if it is too short."""
    key = line.strip(WHITE_SPACE)
    if len(key) < LEAST_CHARACTERS:
        return None
    return hashlib.blake2b(key.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()


def _references(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in rows:
        keys = [list({k for line in (text or "").split("\n") if (k := line_key(line))}) for text in batch["text"]]
        both = np.frombuffer(b"".join(k for found in keys for k in found), ">i8").astype(np.int64).reshape(-1, 2)
        yield pd.DataFrame({"high": both[:, 0], "low": both[:, 1],
                            "document": np.repeat(batch["document"].to_numpy(np.int64), [len(k) for k in keys]),
                            "change": np.int32(1)})


CUT = "n_lines long, n_dropped long, kept string"


def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    found = []
    for text, keys in zip(texts, dropped):
        lines = (text or "").split("\n")
        gone = set() if keys is None else {bytes.fromhex(k) for k in keys}
        kept = [line for line in lines if line_key(line) not in gone] if gone else lines
        found.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(found, columns=["n_lines", "n_dropped", "kept"])


def _document(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def _holders(references: DataFrame) -> DataFrame:
    """Per key: how many documents hold it, and the first of them. Hot keys are counted before they are sent anywhere."""
    held = references.groupBy(*KEY, "document").agg(F.sum("change").alias("held")).where("held > 0")
    return held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"), F.min("document").alias("owner"))


class LineIndex:
    """References and filters in a folder that all executors reach.

    Every change is a folder of its own and counts once its filters, which are
    written last, are complete; a change that was interrupted leaves no trace.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _changes(self) -> list[str]:
        """Folders of the complete changes in order."""
        base = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(base):
            return []
        names = sorted(s.getPath().getName() for s in files.listStatus(base))
        done = self.spark._jvm.org.apache.hadoop.fs.Path
        return [f"{self.path}/{n}" for n in names if files.exists(done(f"{self.path}/{n}/filters/_SUCCESS"))]

    def references(self) -> DataFrame:
        folders = [f"{c}/references" for c in self._changes()]
        return self.spark.read.schema(REFERENCES).parquet(*folders) if folders else self.spark.createDataFrame([], REFERENCES)

    def _filters(self) -> DataFrame | None:
        changes = self._changes()
        return self.spark.read.schema(FILTERS).parquet(f"{changes[-1]}/filters") if changes else None

    def _maybe_held(self, keys: DataFrame, filters: DataFrame, times: int) -> DataFrame:
        """The keys that were added to their shard's filter ``times`` times or more, as far as it can tell."""
        def look_up(lines: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            known = CuckooFilter(found["tables"].iloc[0] if len(found) else ())
            return lines.loc[known.count(lines["high"].to_numpy(), lines["low"].to_numpy()) >= times, KEY]

        lines = keys.withColumn("shard", F.pmod("high", F.lit(max(1, filters.count()))))
        return lines.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(look_up, "high long, low long")

    def _commit(self, references: DataFrame) -> None:
        """Stores references and brings the filters in line with the new counts of their keys."""
        earlier, filters, folders = self.references(), self._filters(), self._changes()
        change = f"{self.path}/{len(folders):08d}-{uuid.uuid4().hex[:8]}"
        references.write.parquet(f"{change}/references")
        new = self.spark.read.schema(REFERENCES).parquet(f"{change}/references")
        keys = new.select(KEY).distinct()
        if filters is None:
            shards = -(-keys.count() // LINES_A_SHARD) or 1
            filters = self.spark.range(shards).select(F.col("id").alias("shard"), F.array().cast("array<binary>").alias("tables"))
            before = self.spark.createDataFrame([], "high long, low long, documents long")
        else:
            shards = filters.count()
            known = self._maybe_held(keys, filters, 1)
            earlier = earlier.join(known, KEY, "left_semi")
            before = _holders(earlier).select(*KEY, "documents")
        after = _holders(earlier.unionByName(new)).select(*KEY, F.col("documents").alias("now"))
        twice = lambda c: F.least(F.coalesce(F.col(c), F.lit(0)), F.lit(2))
        steps = after.join(before, KEY, "full").select(*KEY, (twice("now") - twice("documents")).alias("step")).where("step != 0")

        def bring_up(steps: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            known = CuckooFilter(found["tables"].iloc[0] if len(found) else ())
            for step, change in ((-2, known.remove), (-1, known.remove), (1, known.add), (2, known.add)):
                part = steps[steps["step"] == step]
                for _ in range(abs(step)):
                    change(part["high"].to_numpy(), part["low"].to_numpy())
            shard = (found if len(found) else steps)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "tables": [known.to_bytes()]})

        steps = steps.withColumn("shard", F.pmod("high", F.lit(shards)))
        updated = steps.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(bring_up, FILTERS)
        updated.write.parquet(f"{change}/filters")

    def add(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Counts the lines of new documents."""
        texts = documents.select(_document(id_col).alias("document"), F.col(text_col).alias("text"))
        self._commit(texts.mapInPandas(_references, REFERENCES))

    def remove(self, documents: DataFrame, id_col: str = "doc_id") -> None:
        """Takes documents out again, as if they had never been added."""
        ids = documents.select(_document(id_col).alias("document")).distinct()
        held = self.references().join(ids, "document", "left_semi").groupBy(*KEY, "document").agg(F.sum("change").alias("held"))
        self._commit(held.where("held > 0").select(*KEY, "document", (-F.col("held")).cast("int").alias("change")))

    def shared_lines(self) -> DataFrame:
        """Key, number of documents and first document of every line that several documents hold."""
        references, filters = self.references(), self._filters()
        if filters is None:
            return _holders(references)
        maybe = self._maybe_held(references.select(KEY).distinct(), filters, 2)
        return _holders(references).join(maybe, KEY, "left_semi").where("documents > 1")

    def without_repeats(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Documents of the index without the lines that an earlier one holds: ``row``, ``n_lines``, ``n_dropped``, ``kept``.

        Lines that very many documents hold are few, so they are sent to all
        tasks instead of meeting all their documents in one.
        """
        references = self.references()
        shared = self.shared_lines()
        folder = f"{self.path}-lookup-{uuid.uuid4().hex[:8]}"
        shared.write.parquet(folder)
        shared = self.spark.read.schema("high long, low long, documents long, owner long").parquet(folder)
        heavy = F.col("documents") > HEAVY_SHARE * references.count()
        pairs = references.select(*KEY, "document").distinct() if len(self._changes()) > 1 else references.select(*KEY, "document")
        found = [pairs.join(part, KEY).where("document != owner")
                 for part in (F.broadcast(shared.where(heavy)), shared.where(~heavy))]
        key = F.concat(*[F.lpad(F.hex(c), 16, "0") for c in KEY])
        dropped = found[0].unionByName(found[1]).groupBy("document").agg(F.collect_set(key).alias("dropped"))
        rows = documents.select(F.struct("*").alias("row"), _document(id_col).alias("document"), F.col(text_col).alias("text"))
        cut = rows.join(dropped, "document", "left").select("row", F.pandas_udf(_without, CUT)("text", "dropped").alias("cut"))
        return cut.select("row", "cut.*")
