"""Decision rules and small encodings as Spark column expressions.

The thresholds and labels below are the service's published behaviour:

* baseline suggestion: risk above 0.7 'subir_prioridad' (raise priority),
  above 0.5 'revisar' (review), otherwise 'ok';
* extended suggestion: risk above 0.8 'reasignar' (reassign), above 0.6
  'subir_prioridad', otherwise (also NULL or NaN) 'mantener' (keep);
* reassignment margin: the best candidate must beat the current risk by 0.15;
* low-risk review flag: risk below 0.3.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASELINE_HIGH, BASELINE_REVIEW = 0.7, 0.5
EXTENDED_REASSIGN, EXTENDED_RAISE = 0.8, 0.6
REASSIGN_MARGIN = 0.15
LOW_RISK = 0.3

# Priority values, in the order of the three indicator features.
PRIORITIES = ("Alta", "Baja", "Media")
DEFAULT_PRIORITY = "Media"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def baseline_suggestion(risk) -> Column:
    r = _col(risk)
    return (F.when(r > BASELINE_HIGH, "subir_prioridad")
            .when(r > BASELINE_REVIEW, "revisar")
            .otherwise("ok"))


def extended_suggestion(risk) -> Column:
    r = _col(risk)
    usable = r.isNotNull() & ~F.isnan(r)
    return (F.when(usable & (r > EXTENDED_REASSIGN), "reasignar")
            .when(usable & (r > EXTENDED_RAISE), "subir_prioridad")
            .otherwise("mantener"))


def suggested_due_date(as_of, effort_days) -> Column:
    """``as_of`` plus the effort rounded half to even; negative effort is kept."""
    return F.date_add(_col(as_of), F.bround(_col(effort_days), 0).cast("int"))


def logistic(margin) -> Column:
    """Risk from a decision margin: 1 / (1 + exp(-margin))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(margin)))


def reassign_to(best_risk, current_risk, best_id) -> Column:
    """The best candidate when ``best + margin < current`` in doubles, else NULL."""
    return F.when(_col(best_risk) + F.lit(REASSIGN_MARGIN) < _col(current_risk), _col(best_id))


def low_risk(risk) -> Column:
    return _col(risk) < F.lit(LOW_RISK)


def priority_indicators(priority, unknown: str = "zeros") -> list[Column]:
    """Three 0/1 doubles for 'Alta', 'Baja', 'Media', matched exactly.

    ``unknown='zeros'`` encodes any other value (and NULL) as three zeros;
    ``unknown='media'`` encodes it as 'Media'.
    """
    if unknown not in ("zeros", "media"):
        raise ValueError("unknown must be 'zeros' or 'media'")
    p = _col(priority)
    known = F.coalesce(p.isin(*PRIORITIES), F.lit(False))
    cols = []
    for value in PRIORITIES:
        hit = F.coalesce(p == F.lit(value), F.lit(False))
        if unknown == "media" and value == DEFAULT_PRIORITY:
            hit = hit | ~known
        cols.append(F.when(hit, 1.0).otherwise(0.0))
    return cols
