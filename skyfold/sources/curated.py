"""Curated passenger table: validated ingest and idempotent upserts.

``ingest`` reads both raw tables with their explicit schemas, turns NaN into
NULL, keeps each passenger once, flags rows that fail validation into a
quarantine table (they stay in the curated table too) and writes the curated
table partitioned by ``is_train``.

``upsert`` merges a delivery into a versioned curated table keyed by
PassengerId: rows of new ids are inserted, rows of known ids replaced.  Each
merge writes a new version folder and then a progress record naming the
deliveries applied so far; a stopped run leaves at most an uncommitted version
that the next run overwrites, and a delivery already recorded is skipped, so
replaying deliveries leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.session import scratch_path
from skyfold.sources import tables
from skyfold.sources.tables import AMOUNTS

KEY = "PassengerId"
CABIN_PATTERN = r"^[A-Za-z]/[0-9]+/[PS]$"
CURATED_COLUMNS = [f.name for f in tables.PASSENGER_TRAIN_SCHEMA.fields] + ["is_train"]


def validation_reasons(df: DataFrame) -> F.Column:
    """Array of the reasons a row fails validation (empty when it passes)."""
    checks = [(F.col("Cabin").isNotNull() & ~F.col("Cabin").rlike(CABIN_PATTERN), "malformed_cabin")]
    for c in ["Age"] + AMOUNTS:
        checks.append((F.col(c) < 0, f"negative_{c}"))
    return F.filter(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]), lambda x: x.isNotNull())


def curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train and test passengers stacked with ``is_train``, NaN as NULL, values as delivered."""
    stacked = tables.all_passengers(spark, data_dir)
    return stacked.select(*[F.col(c) for c in CURATED_COLUMNS[:-1]], F.col("is_train").cast("int").alias("is_train"))


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the curated table (partitioned by is_train) and the quarantine; return both."""
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "curated")
    rows = curated_rows(spark, data_dir)
    rows = rows.withColumn("_reasons", validation_reasons(rows))
    rows.drop("_reasons").write.partitionBy("is_train").parquet(f"{base}/passengers")
    (rows.where(F.size("_reasons") > 0).withColumn("reason", F.array_join("_reasons", ","))
     .drop("_reasons").write.parquet(f"{base}/quarantine"))
    curated = spark.read.parquet(f"{base}/passengers").select(*CURATED_COLUMNS)
    quarantine = spark.read.parquet(f"{base}/quarantine")
    return curated, quarantine


def ingest_passengers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, stacked passenger table, one row per PassengerId."""
    curated, _ = ingest(spark, data_dir, out_dir)
    return curated


def _committed(spark: SparkSession, base: str):
    """(version, applied delivery ids) of the newest committed version, or (0, set())."""
    try:
        progress = spark.read.parquet(f"{base}/progress")
    except AnalysisException:
        return 0, set()
    latest = progress.agg(F.max("version")).collect()[0][0]
    if latest is None:
        return 0, set()
    applied = progress.where(F.col("version") == latest).select(F.explode("applied")).collect()
    return int(latest), {r[0] for r in applied}


def upsert(spark: SparkSession, base: str, delivery: DataFrame, delivery_id: str) -> int:
    """Merge ``delivery`` into the curated table under ``base``; returns the committed version."""
    version, applied = _committed(spark, base)
    if delivery_id in applied:
        return version
    batch = delivery.dropDuplicates([KEY]).select(*CURATED_COLUMNS)
    if version:
        current = spark.read.parquet(f"{base}/versions/v={version:06d}")
        merged = current.join(batch.select(KEY), KEY, "left_anti").unionByName(batch)
    else:
        merged = batch
    new_version = version + 1
    merged.write.mode("overwrite").parquet(f"{base}/versions/v={new_version:06d}")
    record = spark.createDataFrame([(new_version, sorted(applied | {delivery_id}))], "version int, applied array<string>")
    record.write.mode("overwrite").parquet(f"{base}/progress/version={new_version}")
    return new_version


def current_table(spark: SparkSession, base: str) -> DataFrame:
    version, _ = _committed(spark, base)
    return spark.read.parquet(f"{base}/versions/v={version:06d}").select(*CURATED_COLUMNS)


def upsert_passengers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each raw passenger table as a delivery and return the curated table."""
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "upserted")
    for name, flag in (("passenger_train", 1), ("passenger_test", 0)):
        df = tables.nan_to_null(tables.read_table(spark, data_dir, name)).withColumn("is_train", F.lit(flag))
        if "Transported" not in df.columns:
            df = df.withColumn("Transported", F.lit(None).cast("boolean"))
        upsert(spark, base, df, name)
    return current_table(spark, base)


_CURATED_SQL_COLUMNS = ("PassengerId, HomePlanet, CryoSleep, Cabin, Destination, "
                        "CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age, VIP, "
                        "CASE WHEN isnan(RoomService) THEN NULL ELSE RoomService END AS RoomService, "
                        "CASE WHEN isnan(FoodCourt) THEN NULL ELSE FoodCourt END AS FoodCourt, "
                        "CASE WHEN isnan(ShoppingMall) THEN NULL ELSE ShoppingMall END AS ShoppingMall, "
                        "CASE WHEN isnan(Spa) THEN NULL ELSE Spa END AS Spa, "
                        "CASE WHEN isnan(VRDeck) THEN NULL ELSE VRDeck END AS VRDeck, Name")

CURATED_PASSENGERS_SQL = f"""
SELECT DISTINCT {_CURATED_SQL_COLUMNS}, Transported, 1 AS is_train FROM passenger_train
UNION ALL
SELECT DISTINCT {_CURATED_SQL_COLUMNS}, NULL::BOOLEAN AS Transported, 0 AS is_train FROM passenger_test
"""
