"""A star warehouse on plain Parquet with all-or-nothing batch loads.

Layout below ``root`` (a shared folder)::

    customer/<version>-<attempt>/   dimension snapshot
    product/<version>-<attempt>/
    date/<version>-<attempt>/
    fact/<version>-<attempt>/       order fact: the ranges of order numbers that the version touched
    fact_ranges/<version>-<attempt>/  where each range of the fact lies, also those of earlier versions
    audit/<version>-<attempt>/      audit rows appended by that version
    batch_changes/<version>-<attempt>/  rows applied, inserted and overwritten by batch and table
    staging/<version>-<attempt>/    staged change rows that no load has applied yet
    _commits/<version>-<attempt>/   one row per applied batch: the commit

A load writes every table of the new version under a fresh attempt folder
and then the commit record, a single file. Readers only follow commit
records, so a load that fails part-way leaves the previous state visible
and its output is never read; the retry writes a new attempt and nothing
is ever overwritten. The commit record also marks its batches as done, so
a rerun resumes with the first batch not marked done.

Several consecutive batches can be applied in one set-based pass (the
default applies everything pending at once); the result equals applying
them one by one, and each batch still becomes visible whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import model
from starload.functions.columns import wall_clock
from starload.operators import batches as B
from starload.operators.audit import changes_by_batch, stamp_audit
from starload.operators.dimensions import evolve_dates, evolve_dimension
from starload.operators.facts import FactChange, evolve_fact, order_range, resolve_keys
from starload.operators.keys import max_value, rank_rows, seed_unknown_member, unknown_member
from starload.session import checkpoint_root, remove_folder

TABLE_SCHEMAS = {
    "customer": model.DIM_CUSTOMER,
    "product": model.DIM_PRODUCT,
    "date": model.DIM_DATE,
    "fact": model.FACT_ORDER,
    "audit": model.CHANGE_AUDIT,
}
TABLES = tuple(TABLE_SCHEMAS)
STAGED_COLUMNS = [f.name for f in model.ORDER_CHANGES.fields]
KEYS = {"customer": "customer_key", "product": "product_key", "date": "date_key"}

# A commit names the folder of every table of its version, the largest
# surrogate keys and audit number so far, and one row per applied batch.
COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType(), False),
     T.StructField("attempt", T.StringType(), False),
     T.StructField("batch_id", T.LongType(), True),
     T.StructField("committed_at", T.TimestampNTZType(), True)]
    + [T.StructField(f"{t}_path", T.StringType(), False) for t in TABLES]
    + [T.StructField(f"{t}_key_max", T.LongType(), False) for t in KEYS]
    + [T.StructField("audit_seq_max", T.LongType(), False),
       T.StructField("staging_path", T.StringType(), True)])

# Where the fact's ranges lie: numbers of a range are ``width`` neighbouring order numbers.
RANGES_SCHEMA = T.StructType([T.StructField("range", T.LongType()), T.StructField("width", T.LongType()),
                              T.StructField("path", T.StringType())])
BATCH_CHANGES = "batch_id bigint, table_name string, rows_applied bigint, inserts bigint, overwrites bigint"

# Load steps after which a test may inject a failure.
FAIL_POINTS = ("dimensions", "fact", "audit")


class InjectedFailure(RuntimeError):
    """Raised on purpose inside a load to exercise recovery."""


class OutOfOrderBatch(RuntimeError):
    """A batch arrived after a batch with a larger id was already applied."""


@dataclass(frozen=True)
class Commit:
    """One committed version: where its tables live and its key counters."""

    version: int
    attempt: str
    paths: dict
    key_max: dict
    audit_seq_max: int
    staging_path: str | None = None

    @classmethod
    def from_row(cls, r) -> "Commit":
        return cls(int(r["version"]), r["attempt"], {t: r[f"{t}_path"] for t in TABLES},
                   {t: int(r[f"{t}_key_max"]) for t in KEYS}, int(r["audit_seq_max"]), r["staging_path"])


@dataclass
class LoadReport:
    """What one call to :meth:`Warehouse.load` committed."""

    commits: list[Commit]
    batches: int


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """Versioned dimension, fact and audit tables below one folder."""

    def __init__(self, spark: SparkSession, root: str, orders_per_range: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders_per_range = orders_per_range
        self._written: set[str] = set()  # staging folders of this object

    # ----------------------------------------------------------------- layout
    def _path(self, table: str, version: int, attempt: str) -> str:
        return f"{self.root}/{table}/{version:012d}-{attempt}"

    def _read(self, table: str, version: int, attempt: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self._path(table, version, attempt))

    def _write(self, df: DataFrame, table: str, version: int, attempt: str) -> DataFrame:
        cols = [f.name for f in TABLE_SCHEMAS[table].fields]
        df.select(*cols).write.mode("errorifexists").parquet(self._path(table, version, attempt))
        return self._read(table, version, attempt)

    def commits(self) -> DataFrame:
        """Every commit record: one row per applied batch (batch_id NULL for setup)."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits/*")

    def _commit(self, version: int, attempt: str, batch_ids: DataFrame | None,
                paths: dict, key_max: dict, audit_seq_max: int, staging_path: str | None = None) -> Commit:
        now = _utc_now()
        fixed = ([F.lit(version).cast("bigint").alias("version"), F.lit(attempt).alias("attempt")],
                 [wall_clock(now).alias("committed_at")]
                 + [F.lit(paths[t]).alias(f"{t}_path") for t in TABLES]
                 + [F.lit(int(key_max[t])).cast("bigint").alias(f"{t}_key_max") for t in KEYS]
                 + [F.lit(int(audit_seq_max)).cast("bigint").alias("audit_seq_max"),
                    F.lit(staging_path).cast("string").alias("staging_path")])
        if batch_ids is None:
            batch_ids = self.spark.createDataFrame([(None,)], "batch_id bigint")
        rows = batch_ids.select(*fixed[0], F.col("batch_id").cast("bigint"), *fixed[1])
        # A single file, so the commit appears at once.
        rows.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_commits/{version:012d}-{attempt}")
        return Commit(version, attempt, dict(paths), dict(key_max), int(audit_seq_max), staging_path)

    # ------------------------------------------------------------------ state
    def head(self) -> Commit:
        """The latest commit: the state every reader sees."""
        rows = self.commits().orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            raise RuntimeError(f"no committed warehouse below {self.root}")
        return Commit.from_row(rows[0])

    def table(self, name: str, at: Commit | None = None) -> DataFrame:
        """A table as of the latest commit (or ``at``). The audit is the whole log."""
        at = at or self.head()
        if name == "audit":
            return self._audit_between(-1, at.version)
        if name == "fact":
            return self._read_fact(self.fact_ranges(at))
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(at.paths[name])

    def fact_ranges(self, at: Commit | None = None) -> list[Row]:
        """``range``, ``width`` and ``path`` of every part of the fact: one row for each range.

        A fact that no load has written yet is one part without a number.
        """
        path = (at or self.head()).paths["fact"]
        if not path.startswith(f"{self.root}/fact_ranges/"):
            return [Row(range=None, width=None, path=path)]
        return self.spark.read.schema(RANGES_SCHEMA).parquet(path).collect()

    def _read_fact(self, ranges: list[Row]) -> DataFrame:
        if not ranges:
            return self.spark.createDataFrame([], model.FACT_ORDER)
        return self.spark.read.schema(model.FACT_ORDER).parquet(*[r.path for r in ranges])

    def _write_fact(self, head: Commit, rows: DataFrame, resolved: DataFrame, version: int,
                    attempt: str) -> FactChange:
        """Write the ranges of the fact that the batches touch, and where all ranges lie now."""
        ranges = self.fact_ranges(head)
        if ranges and ranges[0].width:
            width = ranges[0].width
            hit = {r.range for r in rows.select(order_range(width).alias("range")).distinct().collect()}
        else:  # the first load cuts the fact
            span = self._read_fact(ranges).select("order_number").unionByName(rows.select("order_number")).agg(
                F.count("order_number").alias("n"), (F.max("order_number") - F.min("order_number").cast("decimal(20,0)")).alias("size")).first()
            width = min((int(span["size"] or 0) + 1) * self.orders_per_range // max(span["n"], self.orders_per_range) or 1, 1 << 62)
            hit = {r.range for r in ranges}
        change = evolve_fact(self._read_fact([r for r in ranges if r.range in hit]), resolved, width)
        path = self._path("fact", version, attempt)
        change.fact.write.mode("errorifexists").partitionBy("range").parquet(path)
        written = change.fact.select("range").distinct().collect()
        kept = [(r.range, r.width, r.path) for r in ranges if r.range not in hit]
        self.spark.createDataFrame(kept + [(r.range, width, f"{path}/range={r.range}") for r in written], RANGES_SCHEMA) \
            .coalesce(1).write.mode("errorifexists").parquet(self._path("fact_ranges", version, attempt))
        return change

    def batch_changes(self, after: Commit) -> DataFrame:
        """Rows applied, inserts and overwrites by batch and table of the commits after ``after``."""
        commits = self.commits().filter((F.col("version") > after.version) & F.col("batch_id").isNotNull())
        paths = [self._path("batch_changes", r["version"], r["attempt"])
                 for r in commits.select("version", "attempt").distinct().collect()]
        reader = self.spark.read.schema(BATCH_CHANGES)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], BATCH_CHANGES)

    # ---------------------------------------------------------------- staging
    def staging(self) -> DataFrame:
        """The staged change rows that no load has applied yet."""
        path = self.head().staging_path
        if path is None:
            return self.spark.createDataFrame([], model.ORDER_CHANGES)
        return self.spark.read.schema(model.ORDER_CHANGES).parquet(path)

    def stage(self, feed: DataFrame) -> None:
        """Add change rows to staging; a later :meth:`load_staged` applies their batches."""
        head = self.head()
        version, attempt = head.version + 1, uuid.uuid4().hex[:12]
        self._replace_staging(head, self.staging().unionByName(feed.select(*STAGED_COLUMNS)), version, attempt,
                              lambda path: self._commit(version, attempt, None, head.paths, head.key_max,
                                                        head.audit_seq_max, path))

    def load_staged(self, **options) -> LoadReport:
        """Apply what is staged, see :meth:`load`. The commit that applies a batch takes its rows from staging.

        Rejected batches and those of a failed load stay.
        """
        return self.load(self.staging(), clear_staging=True, **options)

    def _replace_staging(self, head: Commit, rows: DataFrame, version: int, attempt: str, commit) -> Commit:
        path = self._path("staging", version, attempt)
        rows.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        done = commit(path)
        if head.staging_path in self._written:
            remove_folder(self.spark, head.staging_path)
        return done

    def audit_since(self, after: Commit) -> DataFrame:
        """Audit rows appended by commits after ``after``."""
        return self._audit_between(after.version, self.head().version)

    def _audit_between(self, after: int, upto: int) -> DataFrame:
        # One path per commit: the list grows with the number of loads, not the data.
        paths = [r["audit_path"] for r in
                 self.commits().filter((F.col("version") > after) & (F.col("version") <= upto))
                 .select("version", "audit_path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], model.CHANGE_AUDIT)
        return self.spark.read.schema(model.CHANGE_AUDIT).parquet(*paths)

    def done_batches(self) -> DataFrame:
        return self.commits().filter(F.col("batch_id").isNotNull()).select("batch_id").distinct()

    # ------------------------------------------------------------------ setup
    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A new, empty warehouse: each dimension holds only its unknown member."""
        wh = cls(spark, root)
        attempt = uuid.uuid4().hex[:12]
        tables = {
            "customer": unknown_member(spark, model.DIM_CUSTOMER, "customer_key"),
            "product": unknown_member(spark, model.DIM_PRODUCT, "product_key"),
            "date": unknown_member(spark, model.DIM_DATE, "date_key"),
            "fact": spark.createDataFrame([], model.FACT_ORDER),
            "audit": spark.createDataFrame([], model.CHANGE_AUDIT),
        }
        for name in TABLES:
            wh._write(tables[name], name, 0, attempt)
        paths = {t: wh._path(t, 0, attempt) for t in TABLES}
        wh._commit(0, attempt, None, paths, {t: model.UNKNOWN_KEY for t in KEYS}, 0)
        return wh

    @classmethod
    def adopt(cls, spark: SparkSession, root: str, paths: dict[str, str]) -> "Warehouse":
        """A warehouse whose version 0 is an existing set of tables, read in place.

        ``paths`` maps customer, product, date, fact and audit to Parquet
        paths. Later versions are written below ``root`` and the existing tables
        are only read. A dimension is copied only if it lacks the unknown member, which
        the copy then has. One aggregation per table finds the largest keys and audit number.
        """
        wh = cls(spark, root)
        frames = {t: spark.read.schema(TABLE_SCHEMAS[t]).parquet(p) for t, p in paths.items()}
        key_max = {t: max_value(frames[t], KEYS[t], default=model.UNKNOWN_KEY) for t in KEYS}
        seq = max_value(frames["audit"], "audit_seq")
        attempt, paths = uuid.uuid4().hex[:12], dict(paths)
        for t, key in KEYS.items():
            if frames[t].filter(F.col(key) == model.UNKNOWN_KEY).isEmpty():
                wh._write(seed_unknown_member(frames[t], key), t, 0, attempt)
                paths[t] = wh._path(t, 0, attempt)
        wh._commit(0, attempt, None, paths, key_max, seq)
        return wh

    # ------------------------------------------------------------------- load
    def load(self, feed: DataFrame, *, upto_batch: int | None = None,
             reapply_last: bool = False, batches_per_commit: int | None = None,
             commits: int | None = None,
             fail_after: str | None = None, fail_in_commit: int = 0,
             load_time: dt.datetime | None = None, clear_staging: bool = False) -> LoadReport:
        """Apply the feed's accepted, not yet applied batches in batch order.

        Invalid batches are rejected whole (see ``validate_batches``).
        ``upto_batch`` applies only batches up to that id; ``reapply_last``
        applies the last batch that is done once more, and no other;
        ``batches_per_commit`` (or ``commits``, a number of roughly equal
        commits) splits the work into several commits, applied in order.
        ``fail_after`` names a step (one of ``FAIL_POINTS``) after which the
        ``fail_in_commit``-th commit of this call raises, leaving its partial
        output unreachable. ``clear_staging`` takes applied batches from staging.
        """
        if fail_after is not None and fail_after not in FAIL_POINTS:
            raise ValueError(f"fail_after must be one of {FAIL_POINTS}")
        checkpoint_root(self.spark)
        if upto_batch is not None:
            feed = feed.filter(F.col("batch_id") <= F.lit(upto_batch))
        done = self.done_batches()
        # Only batches to apply are validated, so a load costs what is new, not
        # the whole history of the feed.
        if reapply_last:
            candidates = feed.filter(F.col("batch_id") == F.lit(max_value(done, "batch_id", default=-1)))
        else:
            candidates = feed.join(done, "batch_id", "left_anti")
        validation = B.validate_batches(candidates).checkpoint(eager=True)
        pending = B.accepted_batch_ids(validation)
        if not reapply_last:
            # One small aggregation: the oldest pending batch against the newest applied one.
            bounds = (pending.select(F.col("batch_id").alias("p"), F.lit(None).cast("bigint").alias("d"))
                      .unionByName(done.select(F.lit(None).cast("bigint").alias("p"),
                                               F.col("batch_id").alias("d")))
                      .agg(F.min("p").alias("lowest"), F.max("d").alias("highest_done"))
                      .collect()[0])
            if bounds["lowest"] is not None and bounds["highest_done"] is not None \
                    and bounds["lowest"] < bounds["highest_done"]:
                raise OutOfOrderBatch(f"batch {bounds['lowest']} arrived after batch "
                                      f"{bounds['highest_done']} was applied")
        if not (batches_per_commit or commits):
            n = pending.count()
            if n == 0:
                return LoadReport(commits=[], batches=0)
            commit = self._apply(feed, pending, fail_after if fail_in_commit == 0 else None,
                                 load_time or _utc_now(), clear_staging)
            return LoadReport(commits=[commit], batches=n)
        ranked, n = rank_rows(pending, [F.col("batch_id").asc()], "_rank")
        if n == 0:
            return LoadReport(commits=[], batches=0)
        size = batches_per_commit or -(-n // commits)
        chunks = (n + size - 1) // size
        ranked = ranked.withColumn("_chunk", ((F.col("_rank") - 1) / F.lit(size)).cast("bigint"))
        report = LoadReport(commits=[], batches=n)
        for c in range(chunks):
            ids = ranked.filter(F.col("_chunk") == c).select("batch_id")
            fail = fail_after if c == fail_in_commit else None
            report.commits.append(self._apply(feed, ids, fail, load_time or _utc_now(), clear_staging))
            if clear_staging:
                feed = self.staging()
        return report

    def _apply(self, feed: DataFrame, batch_ids: DataFrame, fail_after: str | None,
               load_time: dt.datetime, clear_staging: bool) -> Commit:
        head = self.head()
        version, attempt = head.version + 1, uuid.uuid4().hex[:12]
        # The batches' rows are written once as Parquet, so every later step reads
        # only its columns. The copy goes when the load has ended, well or not.
        copy = self._path("_staging", version, attempt)
        plans: list[DataFrame | None] = []
        try:
            B.stage_times(B.rows_of_batches(feed, batch_ids)).drop("order_datetime_utc").write.mode("errorifexists").parquet(
                copy, compression="zstd")
            return self._write_version(head, version, attempt, self.spark.read.parquet(copy), batch_ids, fail_after,
                                       load_time, clear_staging, plans)
        finally:
            for df in plans:
                if df is not None:
                    df.unpersist()
            remove_folder(self.spark, copy)

    def _write_version(self, head: Commit, version: int, attempt: str, rows: DataFrame, batch_ids: DataFrame,
                       fail_after: str | None, load_time: dt.datetime, clear_staging: bool,
                       plans: list[DataFrame | None]) -> Commit:
        cust = evolve_dimension(self.table("customer", head), rows, model.CUSTOMER,
                                head.key_max["customer"])
        plans.append(cust.plan)
        new_customers = self._write(cust.dimension, "customer", version, attempt)
        dat = evolve_dates(self.table("date", head), rows, head.key_max["date"])
        new_dates = self._write(dat.dimension, "date", version, attempt)
        prod = evolve_dimension(self.table("product", head), rows, model.PRODUCT,
                                head.key_max["product"])
        plans.append(prod.plan)
        new_products = self._write(prod.dimension, "product", version, attempt)
        if fail_after == "dimensions":
            raise InjectedFailure("failure injected after the dimension writes")

        resolved = resolve_keys(rows, new_customers, new_dates, new_products)
        fact = self._write_fact(head, rows, resolved, version, attempt)
        plans.append(fact.plan)
        if fail_after == "fact":
            raise InjectedFailure("failure injected after the fact write")

        no_order = F.lit(None).cast("bigint").alias("_order")
        changes = (cust.changes.select("*", no_order)
                   .unionByName(dat.changes.select("*", no_order))
                   .unionByName(prod.changes.select("*", no_order))
                   .unionByName(fact.changes))
        stamped, seq_max = stamp_audit(changes, head.audit_seq_max, load_time)
        self._write(stamped, "audit", version, attempt)
        changes_by_batch(stamped, rows).write.mode("errorifexists").parquet(self._path("batch_changes", version, attempt))
        if fail_after == "audit":
            raise InjectedFailure("failure injected before the commit")
        paths = {t: self._path(t, version, attempt) for t in TABLES} | {
            "fact": self._path("fact_ranges", version, attempt)}
        key_max = {"customer": cust.key_max, "product": prod.key_max, "date": dat.key_max}

        def commit(staging_path: str | None) -> Commit:
            return self._commit(version, attempt, batch_ids, paths, key_max, seq_max, staging_path)

        if not clear_staging:
            return commit(head.staging_path)
        return self._replace_staging(head, self.staging().join(batch_ids, "batch_id", "left_anti").select(*STAGED_COLUMNS),
                                     version, attempt, commit)

    # ------------------------------------------------------------ corrections
    def move_facts(self, moves: dict[str, DataFrame], load_time: dt.datetime | None = None) -> Commit | None:
        """Point the facts of some dimension members at others, all in one commit.

        ``moves`` gives ``old_key`` and ``new_key`` for each dimension's name. Only ranges of the fact with such
        orders are written, and each moved order is audited as an overwrite. Without such orders nothing is committed.
        """
        checkpoint_root(self.spark)
        head = self.head()
        rows, moved = self.table("fact", head).select(*model.FACT_COLUMNS), F.lit(False)
        for name, pairs in moves.items():
            rows = rows.join(pairs.select(F.col("old_key").alias(KEYS[name]), F.col("new_key").alias(f"_{name}")), KEYS[name], "left")
            moved = moved | F.col(f"_{name}").isNotNull()
        rows = rows.filter(moved).withColumns({KEYS[name]: F.coalesce(f"_{name}", KEYS[name]) for name in moves}).select(
            *model.FACT_COLUMNS, F.lit(0).cast("bigint").alias("batch_id")).checkpoint(eager=True)
        if rows.isEmpty():
            return None
        version, attempt = head.version + 1, uuid.uuid4().hex[:12]
        fact = self._write_fact(head, rows, rows, version, attempt)
        try:
            stamped, seq_max = stamp_audit(fact.changes, head.audit_seq_max, load_time or _utc_now())
            self._write(stamped, "audit", version, attempt)
        finally:
            fact.plan.unpersist()
        paths = head.paths | {"fact": self._path("fact_ranges", version, attempt), "audit": self._path("audit", version, attempt)}
        return self._commit(version, attempt, None, paths, head.key_max, seq_max, head.staging_path)
