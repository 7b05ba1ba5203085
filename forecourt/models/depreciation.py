"""One small regression per car model, solved in closed form inside the aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, exp, expm1, try_divide, when

from forecourt.models.moments import moment_columns, scatter_name
from forecourt.operators import encoding
from forecourt.operators.cleaning import MODEL_KEY, filter_named_models
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings

_VARIABLES = ("year", "kms_driven", "log_price")


def fit_per_model(
    listings: DataFrame, min_rows: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress log price on year and distance within each model that has `min_rows` listings.

    `base_price` is for the form's default car. `year_factor` is the share of value left a year
    older, and `kms_factor` the share left after 10,000 km more. All three are null if the model's
    years and distances lie on one line, so that their effects cannot be told apart.
    """
    rows = encoding.log_target(filter_named_models(listings))
    year, kms = col("year"), col("kms_driven")
    corners = rows.groupBy(*MODEL_KEY).agg(
        count("*").alias("train_rows"),
        *(F.min(name).alias(f"min_{name}") for name in ("year", "kms_driven")),
        *(F.max(name).alias(f"max_{name}") for name in ("year", "kms_driven")),
    )
    boxes = Lookup.of(corners.where(col("train_rows") >= min_rows))
    boxed = boxes.join_to(rows, MODEL_KEY, "inner")

    # Points on one line lie on a diagonal of their bounding box. Whole numbers decide that exactly.
    width = (col("max_year") - col("min_year")).cast("decimal(19,0)")
    height = (col("max_kms_driven") - col("min_kms_driven")).cast("decimal(19,0)")
    across = (year - col("min_year")) * height
    rising = bool_and((kms - col("min_kms_driven")) * width == across)
    falling = bool_and((col("max_kms_driven") - kms) * width == across)
    moments = boxed.groupBy(*MODEL_KEY, "train_rows").agg(
        (rising | falling).alias("on_one_line"), *moment_columns(_VARIABLES)
    )

    yy, yk, yp = (col(scatter_name("year", other)) for other in _VARIABLES)
    kk, kp = (col(scatter_name("kms_driven", other)) for other in _VARIABLES[1:])
    determinant = when(~col("on_one_line"), yy * kk - yk * yk)
    per_year = try_divide(yp * kk - kp * yk, determinant)
    per_km = try_divide(kp * yy - yp * yk, determinant)
    base = (
        col("mean_log_price")
        + per_year * (settings.default_year - col("mean_year"))
        + per_km * (settings.default_kms - col("mean_kms_driven"))
    )
    return moments.select(
        *MODEL_KEY,
        "train_rows",
        expm1(base).alias("base_price"),
        exp(-per_year).alias("year_factor"),
        exp(10_000 * per_km).alias("kms_factor"),
    )
