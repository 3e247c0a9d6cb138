"""From raw device reports to a publishable ranking per campaign, in stages that a rerun can take up."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprivacy.plans.campaigns import LIKELIHOOD, estimate_all, unbiased_estimates
from routeprivacy.sources.reports import ingest_reports, read_clean_reports
from routeprivacy.sources.stage import write_stage
from routeprivacy.sources.tables import bounded_broadcast

RANKING = (
    "campaign_id long, rank int, start_code string, end_code string, start_label string, end_label string, "
    "prob double, share double, std_error double"
)


def finished_stages(spark: SparkSession, root: str) -> set[str]:
    """Stages that the last run under ``root`` finished, none where it never began."""
    try:
        return {r["stage"] for r in spark.read.schema("stage string").parquet(f"{root}/progress").collect()}
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise


def ranked_routes(estimates: DataFrame, unbiased: DataFrame, districts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most travelled routes of every campaign with codes, labels and certainty.

    Routes are ordered by theta rounded to 12 decimals, ties by their bit strings.
    """
    order = Window.partitionBy("campaign_id").orderBy(F.desc(F.round("theta", 12)), "origin_start", "origin_end")
    top = estimates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    top = top.join(unbiased, ["campaign_id", "origin_start", "origin_end"])
    for end in ("start", "end"):
        place = districts.select("position", F.col("code").alias(f"{end}_code"), F.col("label").alias(f"{end}_label"))
        top = top.withColumn("position", F.instr(f"origin_{end}", "1") - 1).join(bounded_broadcast(place), "position").drop("position")
    names = [part.split()[0] for part in RANKING.split(", ")]
    return top.withColumnRenamed("theta", "prob").select(*names)


def run_campaign_study(reports: DataFrame, campaigns: DataFrame, districts: DataFrame, root: str, k: int = 10) -> DataFrame:
    """Validate, estimate and rank; returns the ranking of all campaigns.

    Under ``root`` each stage leaves its own table: ``reports`` (clean ones per campaign,
    and the quarantine), ``estimates``, ``unbiased``, ``ranking``, and in ``files`` one
    headerless CSV file per campaign.  ``progress`` lists the finished stages.  A run that
    finds some of them finished goes on after them; after a complete run all stages
    are made anew and replace what was there.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = reports.sparkSession

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}")

    def clean() -> DataFrame:
        return read_clean_reports(spark, f"{root}/reports")

    def write_files() -> None:
        ranking = table("ranking").repartition("campaign_id").sortWithinPartitions("campaign_id", "rank")
        ranking.write.mode("overwrite").partitionBy("campaign_id").csv(f"{root}/files", header=False)

    stages = {
        "reports": lambda: ingest_reports(reports, campaigns, f"{root}/reports"),
        "estimates": lambda: write_stage(estimate_all(clean(), campaigns, districts, LIKELIHOOD), f"{root}/estimates"),
        "unbiased": lambda: write_stage(unbiased_estimates(clean(), campaigns, districts), f"{root}/unbiased"),
        "ranking": lambda: write_stage(ranked_routes(table("estimates"), table("unbiased"), districts, k), f"{root}/ranking"),
        "files": write_files,
    }
    done = finished_stages(spark, root)
    if done == set(stages):
        done = set()
        write_stage(spark.createDataFrame([], "stage string"), f"{root}/progress")
    for name, make in stages.items():
        if name not in done:
            make()
            done.add(name)
            write_stage(spark.createDataFrame([(n,) for n in sorted(done)], "stage string"), f"{root}/progress")
    return table("ranking")
