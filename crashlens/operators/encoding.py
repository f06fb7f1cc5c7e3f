"""Feature encoding: category indexing, one-hot vectors, assembly and
scaling as MLlib pipeline stages.

Every stage is fitted on the rows passed to ``Pipeline.fit`` (the training
split), and each fitted indexer is one aggregate over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    IndexToString,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature sets of the severity models.
WIDE_NUMERIC = [
    "start_lat", "start_lng", "Distance", "Temperature", "Humidity", "Pressure", "Visibility",
    "Wind_Speed", "Is_Complex_Road", "Hour", "Day_of_Week", "Month", "Year", "DayOfWeek",
    "Duration", "Is_Weekend",
]
MODEL_FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway", "roundabout",
    "station", "stop", "traffic_calming", "traffic_signal",
]
WIDE_CATEGORICAL = ["state", "timezone", "weather_condition", "sunrise_sunset", "Season"]
REDUCED_CATEGORICAL = ["weather_condition", "Season"]
NO_GEO_NUMERIC = [
    "Distance", "Temperature", "Humidity", "Pressure", "Visibility", "Wind_Speed", "Hour",
    "DayOfWeek", "Month",
]
NO_GEO_CATEGORICAL = ["state", "timezone", "weather_condition", "sunrise_sunset"]


def flags_as_numbers(df: DataFrame, flags: Sequence[str] = MODEL_FLAGS) -> DataFrame:
    """Road flags as 0/1 doubles, NULL as 0."""
    return df.withColumns(
        {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in flags if f in df.columns}
    )


def category_stages(categorical: Sequence[str]) -> tuple[list, list[str]]:
    """Indexers (by falling frequency; unseen and NULL values share one extra
    index) and one-hot encoders keeping every slot."""
    if not categorical:
        return [], []
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    indexer = StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=False, handleInvalid="error")
    return [indexer, encoder], vec


def assembler(inputs: Sequence[str], output: str = "features", handle_invalid: str = "keep"):
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle_invalid)


def encode_pipeline(numeric: Sequence[str], flags: Sequence[str], categorical: Sequence[str],
                    impute: Sequence[str] = ()) -> Pipeline:
    """Impute NULL and NaN in ``impute`` (means of the fitted rows), index,
    one-hot and assemble into ``features``."""
    stages = []
    numeric = list(numeric)
    if impute:
        outs = [f"{c}_filled" for c in impute]
        stages.append(Imputer(inputCols=list(impute), outputCols=outs, strategy="mean"))
        numeric = [f"{c}_filled" if c in impute else c for c in numeric]
    cat_stages, vecs = category_stages(categorical)
    stages += cat_stages
    stages.append(assembler(numeric + list(flags) + vecs))
    return Pipeline(stages=stages)


def label_indexer(label: str, output: str = "label") -> StringIndexer:
    """Dense label index in ascending order of the label's value (1, 2, 3,
    4 become 0, 1, 2, 3). The model has no class beyond those it was fitted
    on; call ``setHandleInvalid("keep")`` on it before scoring other rows."""
    return StringIndexer(inputCol=f"{label}_text", outputCol=output,
                         stringOrderType="alphabetAsc", handleInvalid="error")


def with_label_text(df: DataFrame, label: str) -> DataFrame:
    """The label as zero-padded text, so alphabetical order is numeric order."""
    return df.withColumn(f"{label}_text", F.format_string("%012d", F.col(label).cast("long")))


def label_decoder(model: PipelineModel, prediction: str = "prediction",
                  output: str = "predicted_value") -> IndexToString:
    """Map predicted indexes back to the original label text."""
    indexer = next(s for s in model.stages if getattr(s, "getOutputCol", lambda: None)() == "label")
    return IndexToString(inputCol=prediction, outputCol=output, labels=indexer.labels)


def standardize(inputs: Sequence[str], output: str = "scaled") -> list:
    """Assemble and scale to zero mean and unit sample stddev."""
    return [
        VectorAssembler(inputCols=list(inputs), outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol=output, withMean=True, withStd=True),
    ]
