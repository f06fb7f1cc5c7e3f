"""Statistical column expressions evaluated inside the JVM.

Student's t tail probabilities use the regularised incomplete beta function
of Apache Commons Math, which ships with Spark, through ``try_reflect``; the
computation therefore stays in the query plan instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any input is NULL or the library call fails."""
    call = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    )
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``df``
    degrees of freedom: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    return regularized_beta(x, df / F.lit(2.0), F.lit(0.5))
