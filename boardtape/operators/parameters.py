"""Read and update the named high-water marks of the incremental jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from boardtape.operators.keyed import update_rows
from boardtape.tables import JOB_PARAMETERS

FRONTIER_PARAMETER = "max_post_number"
CUTOFF_PARAMETER = "ticker_recent_date"


def stored_frontier(parameters: DataFrame) -> int:
    """Return the newest message id known to exist, or 0 if none is recorded."""
    row = parameters.filter(col("name") == FRONTIER_PARAMETER).first()
    return (row and row.value_int) or 0


def upsert_frontier(parameters: DataFrame, frontier: int) -> DataFrame:
    """Return the parameters with the frontier row updated, or inserted if missing."""
    frontier_df = JOB_PARAMETERS.frame(
        parameters.sparkSession, [(FRONTIER_PARAMETER, frontier, None)]
    )
    updated = update_rows(parameters, frontier_df.drop("value_date"), ["name"])
    return updated.unionByName(frontier_df.join(parameters, "name", "left_anti"))


def update_parameter(
    parameters: DataFrame, name: str, value_df: DataFrame
) -> DataFrame:
    """Update the named parameter from a single-row DataFrame. An unknown name is not inserted."""
    return update_rows(parameters, value_df.withColumn("name", lit(name)), ["name"])
