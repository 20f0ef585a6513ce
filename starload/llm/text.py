"""Shared pieces of the corpus operators: words, hashes and intermediate tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

#: Words remembered per Python worker before its memo starts afresh.
MEMO_ENTRIES = 500_000
#: Odd constants of the polynomial window hash and its final mixing.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Spark's setting to delete a query's shuffle files when the query ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Memo(dict):
    """A bounded dict that fills itself: ``memo[key]`` computes a missing value once. It is pickled empty."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __reduce__(self):
        return type(self), (self.compute,)

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def word_hashes(words: list[bytes], memo: Memo) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def word_memo(seed: int = 0) -> Memo:
    return Memo(lambda word: xxhash.xxh3_64_intdigest(word, seed))


def hashes_of_words(data: bytes, any_case: bool = False) -> np.ndarray:
    """64-bit hash of every word that ASCII white space separates, for a whole text at once.

    ``any_case`` treats A-Z as a-z. The hashes differ from those of ``word_hashes``.
    """
    pieces, start = [np.zeros(0, np.uint64)], 0
    while start < len(data):
        gap = _GAP.search(data, start + _PIECE)  # long texts are cut between words
        end = gap.start() if gap else len(data)
        pieces.append(_hash_piece(np.frombuffer(data, np.uint8, end - start, start), any_case))
        start = end
    return np.concatenate(pieces)


def _hash_piece(data: np.ndarray, any_case: bool) -> np.ndarray:
    """A word's hash is the polynomial of its bytes, taken from running sums over the text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _POWERS[1 << max(16, len(data).bit_length())]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_ANY_CASE if any_case else _CODES)[data] * powers[:len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(n - 1, base, np.uint64))])
                 for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)))


_POWERS = Memo(_powers)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(31)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    return hashes


#: A random-looking number for every byte; the second table gives A-Z those of a-z.
_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
_ANY_CASE = _CODES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_IN_WORD = np.array([not bytes([b]).isspace() for b in range(256)])
_GAP = re.compile(rb"\s")
_PIECE = 1 << 20


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values occur in a table of ascending ones."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for j in range(size):
        out *= _BASE
        out += hashes[j:j + len(out)]
    return _mixed(out)


def map_rows(df: DataFrame, rows: Callable[[], Callable[[dict], dict | Iterator[dict] | None]], schema: str, max_bytes: int = 8 << 20) -> DataFrame:
    """Run a function over Arrow batches given as a dict of columns.

    ``rows()`` is called once per task and returns the function, so that it can
    build its memo tables there. Schema and columns follow the dict it returns. It gets
    about ``max_bytes`` at once, so that long texts do not add up in memory. Where much comes of little, it yields
    several dicts, each sent on before the next is made.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = rows()
        for batch in batches:
            for part in _slices(batch, max_bytes):
                made = convert(dict(zip(part.schema.names, part.columns, strict=True)))
                for out in [made] if isinstance(made, dict) else made or ():
                    yield pa.RecordBatch.from_arrays(
                        [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                         for c, f in zip(out.values(), arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, max_bytes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    Where that is unset, the folder given to ``setCheckpointDir`` is used; without either, Spark's warehouse folder.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{root}/corpus/{name}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder (see :func:`scratch`) and read it back.

    The table cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Shuffle files of the write are of no more use then, and Spark deletes them at once.
    """
    path = scratch(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP) if before is None else spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
