"""What grades depend on: the kinds of activity, and the strictness of the course."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.predicates import all_not_null
from coursepulse.models.features import null_if_negative
from coursepulse.operators.joins import Lookup
from coursepulse.operators.linear_system import SparseMatrix, solve
from coursepulse.reports.enrolments import aggregate_enrolments
from coursepulse.schemas import COUNTERS
from coursepulse.sources.scratch import materialize

# Course views, quiz views, module views and submissions. The total would overlap with them.
PREDICTORS = COUNTERS[1:]

# Predictors whose correlation matrix has an eigenvalue below this are taken as collinear.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_grade_regression(logs: DataFrame) -> DataFrame:
    """Ordinary least squares of an enrolment's grade on its log mean activity of each kind.

    Gives the ``coefficient`` of each ``term``, with ``r_squared`` and ``observation_count``. The
    first two are null if the fit is not unique. The cluster reduces the enrolments to their means
    and covariances in one pass, which leaves four equations to solve.
    """
    predictors = (
        F.zeroifnull(F.log1p(F.avg(null_if_negative(c)))).alias(c) for c in PREDICTORS
    )
    observations = aggregate_enrolments(logs, *predictors).filter(all_not_null("grade"))
    variables = (*PREDICTORS, "grade")
    count, varies, means, covariances = observations.agg(
        F.count("*"),
        F.array(*(F.min(variable) < F.max(variable) for variable in variables)),
        F.array(*map(F.avg, variables)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in variables))
                for a in variables
            )
        ),
    ).first()

    coefficients, r_squared = _solve_least_squares(varies, means, covariances)
    terms = (
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip(("intercept", *PREDICTORS), coefficients)
    )
    return logs.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*terms)),
        F.lit(r_squared).cast("double").alias("r_squared"),
        F.lit(count).cast("long").alias("observation_count"),
    )


def estimate_course_difficulty(
    logs: DataFrame, penalty: float = 5.0, max_error: float = 0.001
) -> DataFrame:
    """Each course's mean grade, plain and adjusted for the strength of its students.

    A grade is modelled as the overall mean plus a course effect plus a student effect, fitted by
    least squares with a ridge ``penalty`` on the effects. ``adjusted_grade`` is the mean plus the
    course's effect; lower is stricter.

    A student's effect follows directly from the effects of their courses. Substituting it leaves
    one equation per course, coupled to the others through common students. If each holds to within
    ``max_error`` times the excess of its diagonal over that coupling, no effect is off by more than
    ``max_error``.
    """
    graded = materialize(aggregate_enrolments(logs).filter(all_not_null("grade")))
    overall = graded.agg(F.zeroifnull(F.avg("grade"))).first()[0]
    surplus = F.col("grade") - overall
    penalised_count = F.count("*") + penalty
    students = graded.groupBy("userid").agg(
        (1 / penalised_count).alias("weight"),
        (F.sum(surplus) / penalised_count).alias("strength"),
    )
    rows = materialize(Lookup.of(students, ["userid"]).join(graded))
    equations = materialize(
        rows.groupBy(F.col("courseid").alias("node")).agg(
            F.count("*").alias("graded_count"),
            F.avg("grade").alias("mean_grade"),
            penalised_count.alias("diagonal"),
            F.sum(surplus - F.col("strength")).alias("constant"),
            (max_error * penalty * (1 + F.sum("weight"))).alias("tolerance"),
        )
    )

    def matrix(source: str, target: str, weight: Column) -> SparseMatrix:
        return SparseMatrix(
            rows.select(source, target, weight).toDF("source", "target", "weight")
        )

    with (
        matrix("courseid", "userid", F.col("weight")) as to_students,
        matrix("userid", "courseid", F.lit(1.0)) as to_courses,
    ):
        effects = solve(
            equations, lambda vector: to_courses.times(to_students.times(vector))
        )
    return equations.join(effects, "node").select(
        F.col("node").alias("courseid"),
        "graded_count",
        "mean_grade",
        (overall + F.col("x")).alias("adjusted_grade"),
    )


def _solve_least_squares(
    varies: list[bool | None], means: list[float], covariances: list[list[float]]
) -> tuple[list[float | None], float | None]:
    """Intercept, slopes and R squared from the moments of the predictors and, last, the outcome."""
    no_unique_fit = [None] * len(varies), None
    if not all(varies[:-1]):
        return no_unique_fit
    moments = np.array(covariances)
    among_predictors = moments[:-1, :-1]
    with_outcome = moments[:-1, -1]
    spreads = np.sqrt(np.diag(among_predictors))
    if not spreads.all():
        return no_unique_fit
    if (
        np.linalg.eigvalsh(among_predictors / np.outer(spreads, spreads))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return no_unique_fit
    slopes = np.linalg.solve(among_predictors, with_outcome)
    intercept = means[-1] - slopes @ means[:-1]
    r_squared = float(slopes @ with_outcome / moments[-1, -1]) if varies[-1] else None
    return [float(intercept), *slopes.tolist()], r_squared
