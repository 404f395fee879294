"""County indicators and the model input rows (design matrix).

The county vocabulary is fitted on training rows only and sorted by exact text, so an unseen
county encodes as all zeros. The vocabulary is one entry per county (a model's label set, like
any ``StringIndexer``), not per row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.split import CUTOFF_CTE, SUPERVISED_ROWS_CTES
from salescast.schemas import FEATURE_COLUMNS

# Order of the numeric model inputs: calendar parts, lags, then rolling mean/std pairs.
DESIGN_FEATURES = FEATURE_COLUMNS


def county_encoder_stages(county_col: str = "county") -> list:
    """Stages that turn ``county`` into an indicator vector ``county_vec``.

    ``alphabetAsc`` sorts labels by exact text. ``handleInvalid='keep'`` reserves one extra
    index for unseen labels and ``dropLast`` drops exactly that slot, so every training county
    keeps an indicator and an unseen county is all zeros.
    """
    return [
        StringIndexer(
            inputCol=county_col, outputCol="county_idx", stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCol="county_idx", outputCol="county_vec", dropLast=True),
    ]


def fit_county_encoder(train: DataFrame, county_col: str = "county") -> PipelineModel:
    return Pipeline(stages=county_encoder_stages(county_col)).fit(train)


def county_indicators(split_rows: DataFrame) -> DataFrame:
    """Each supervised row with ``indicators``: an ARRAY<INT> over the training vocabulary."""
    encoder = fit_county_encoder(split_rows.where(F.col("split") == "train"))
    encoded = encoder.transform(split_rows)
    return encoded.withColumn(
        "indicators", vector_to_array("county_vec").cast("array<int>")
    ).drop("county_idx", "county_vec")


def design_rows(split_rows: DataFrame, label_col: str = "target_y") -> DataFrame:
    """``features``: the 21 numeric inputs then the county indicators, and ``label``."""
    encoded = county_indicators(split_rows)
    numeric = F.array(*[F.col(c).cast("double") for c in DESIGN_FEATURES])
    return encoded.select(
        "county", "ds", "split",
        F.concat(numeric, F.col("indicators").cast("array<double>")).alias("features"),
        F.col(label_col).alias("label"),
    )


def assembler(feature_cols: list[str] = DESIGN_FEATURES) -> VectorAssembler:
    """Vector of the numeric inputs followed by ``county_vec``."""
    return VectorAssembler(
        inputCols=[*feature_cols, "county_vec"], outputCol="features", handleInvalid="keep"
    )


_SPLIT_ROWS = """
, split_rows AS (
  SELECT sup.*, CASE WHEN ds <= (SELECT cutoff FROM c) THEN 'train' ELSE 'validation' END AS split FROM sup
),
vocab AS (
  SELECT list(DISTINCT county ORDER BY county) AS names
  FROM split_rows WHERE split = 'train'
),
enc AS (
  SELECT r.county, r.ds, r.split,
         list_transform((SELECT names FROM vocab),
                        lambda v: CAST(r.county = v AS INTEGER)) AS indicators
  FROM split_rows r
)
"""


def _crosscheck_sql(select: str) -> str:
    return SUPERVISED_ROWS_CTES + CUTOFF_CTE + _SPLIT_ROWS + select


COUNTY_ONE_HOT_SQL = _crosscheck_sql("SELECT county, ds, split, indicators FROM enc")

DESIGN_MATRIX_SQL = _crosscheck_sql(
    "SELECT r.county, r.ds, r.split, list_concat(["
    + ", ".join(f"CAST(r.{c} AS DOUBLE)" for c in DESIGN_FEATURES)
    + "], CAST(e.indicators AS DOUBLE[])) AS features, r.target_y AS label "
    "FROM split_rows r JOIN enc e ON r.county = e.county AND r.ds = e.ds"
)
