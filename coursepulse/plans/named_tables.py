"""Load, repair and cast the log under one catalog table name, profiling the tables at each stage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.plans import cleaning, loading
from coursepulse.quality.averages import contains_comma
from coursepulse.schemas import AVERAGES, TOTAL_AVERAGE
from coursepulse.sources.catalog import Database
from coursepulse.sources.store import Store

STAGE_INVENTORY = "stage_inventory"


def maintain_named_tables(
    store: Store,
    log_folder: str,
    department_folder: str,
    database: Database | None = None,
) -> DataFrame:
    """Load, repair and cast ``user_logs``, and return a profile of each table after each stage.

    The catalog table reflects a stage's data and schema as soon as the stage commits, and stays at
    the previous stage if it fails. Rows with an invalid average go to ``rejected_logs``. A restart
    resumes after the last completed stage, and does not look for new exports once the load stage
    has completed.
    """
    stages = {
        "load": lambda: loading.bootstrap_database(
            store, log_folder, department_folder, database
        ),
        "repair": lambda: cleaning.repair_decimal_commas(store),
        "retype": lambda: cleaning.cast_averages_in_steps(store, [AVERAGES]),
    }
    store.refresh_names()
    for stage, run_stage in stages.items():
        if (checkpoint_key := f"stage.{stage}") in store.current().notes:
            continue
        run_stage()
        profiles = [
            _profile_table(*table_entry)
            for table_entry in store.refresh_names().tables().items()
        ]
        inventory_df = reduce(DataFrame.unionByName, profiles)
        with store.commit() as commit:
            commit.append(
                STAGE_INVENTORY, inventory_df.select(F.lit(stage).alias("stage"), "*")
            )
            commit.notes[checkpoint_key] = "complete"
    return store.read(STAGE_INVENTORY)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    float_columns = [column for column, dtype in df.dtypes if dtype == "float"]
    string_columns = [
        column
        for column in df.columns
        if column in AVERAGES and column not in float_columns
    ]
    activity = (
        F.col(TOTAL_AVERAGE)
        if TOTAL_AVERAGE in float_columns
        else F.lit(None).cast("float")
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(float_columns)).alias("float_columns"),
        F.count_if(contains_comma(string_columns)).alias("comma_rows"),
        F.avg(activity).alias("total_average_activity"),
    )
