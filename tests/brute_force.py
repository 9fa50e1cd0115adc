"""pandas helpers for computing expected results without Spark."""

import pandas as pd

ENROLMENT_KEY = ["courseid", "userid"]


def table(data_dir: str, name: str = "user_logs") -> pd.DataFrame:
    """Read a table with nullable dtypes, so 64-bit ids stay exact in columns with nulls."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet", dtype_backend="numpy_nullable")


def aggregate_enrolments(
    logs: pd.DataFrame, **aggregates: tuple[str, str]
) -> pd.DataFrame:
    """Return one row per enrolment, sorted by key, with its grade and any named aggregates."""
    grade = logs.namer_level.where(logs.namer_level.isin(list("2345"))).astype("Int32")
    grouped = logs.assign(grade=grade).groupby(ENROLMENT_KEY, as_index=False)
    return grouped.agg(grade=("grade", "max"), **aggregates)


def filter_active_rows(logs: pd.DataFrame) -> pd.DataFrame:
    """Return the rows with at least one event and a non-null student and week."""
    return logs[logs.s_all > 0].dropna(subset=["userid", "num_week"])


def build_weekly_profiles(logs: pd.DataFrame) -> pd.DataFrame:
    """Pivot event counts to one row per student and one column per week."""
    active_df = filter_active_rows(logs).astype({"s_all": float})
    return (
        active_df.groupby(["userid", "num_week"])
        .s_all.sum()
        .unstack(fill_value=0)
        .sort_index(axis=1)
    )


def to_tuples(df: pd.DataFrame) -> list[tuple]:
    """Convert the rows to plain tuples, with None for null."""
    return list(
        df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
    )
