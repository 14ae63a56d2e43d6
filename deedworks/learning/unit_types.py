"""Impute missing unit types with a classifier trained on unit size and parcel context."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from deedworks.fields import LOT_FIELDS, SLOTS
from deedworks.functions.expressions import aliased_exprs
from deedworks.model.entities import SALE_PARCEL_KEY
from deedworks.model.sales_model import SalesModel
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage, stage_with_metrics
from deedworks.sources.store import TableStore

ACCURACY_TABLE = "unit_type_accuracy"

_IS_LABELLED = "coalesce(codtyploc BETWEEN 1 AND 4, false)"

# Aggregated over the lines of a unit's sale parcel. None depends on any unit's type, so there is no label leakage.
_CONTEXT_FEATURES = {
    "with_land": "bool_or(has_land)",
    "with_lots": f"bool_or(coalesce({', '.join(LOT_FIELDS)}) IS NOT NULL)",
    "with_lot_area": f"bool_or(coalesce({', '.join(f'area_{slot}' for slot in SLOTS)}) IS NOT NULL)",
}

# Each feature has at most a few dozen distinct values; -1 encodes a missing value.
_FEATURES = (
    "if(sbati IS NULL, -1, floor(8 * ln(1D + greatest(sbati, 0))))",
    "if(nbpprinc IS NULL, -1, least(greatest(nbpprinc, 0), 10))",
    *(f"int({name})" for name in _CONTEXT_FEATURES),
)


def predict_types(model: SalesModel) -> DataFrame:
    """Predict types for unlabelled units (role ``fill``) and the latest year's labelled units (role ``test``).

    The remaining labelled units train a decision tree. They are first aggregated into counts per feature
    combination, so the tree trains on the same small weighted table regardless of input partitioning.
    """
    context_features = model.lines.groupBy(*SALE_PARCEL_KEY).agg(
        *aliased_exprs(**_CONTEXT_FEATURES)
    )
    units = null_safe_join(
        model.table("local"), context_features, SALE_PARCEL_KEY
    ).selectExpr(
        "file_name",
        "no_ligne",
        "codtyploc",
        "anneemut",
        f"CAST(array({', '.join(_FEATURES)}) AS array<double>) AS traits",
    )
    units, year_range = stage_with_metrics(
        units,
        "units",
        first=f"min(if({_IS_LABELLED}, anneemut, NULL))",
        last="coalesce(max(anneemut), 0)",
    )
    role_expr = f"CASE WHEN NOT {_IS_LABELLED} THEN 'fill' WHEN anneemut = {year_range['last']} THEN 'test' END"
    units = units.selectExpr("*", f"{role_expr} AS role")
    units_to_score = units.filter("role IS NOT NULL").withColumn(
        "features", array_to_vector("traits")
    )
    if year_range["first"] in (None, year_range["last"]):
        predictions = units_to_score.selectExpr("*", "NULL AS prediction")
    else:
        counts = units.filter("role IS NULL").groupBy("traits", "codtyploc").count()
        classifier = DecisionTreeClassifier(
            labelCol="codtyploc", weightCol="count", maxDepth=7, maxBins=256, seed=0
        )
        training = stage(counts, "unit-counts").withColumn(
            "features", array_to_vector("traits")
        )
        predictions = classifier.fit(training).transform(units_to_score)
    return predictions.selectExpr(
        "file_name", "no_ligne", "role", "codtyploc", "int(prediction) AS predicted"
    )


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Return the test set size and accuracy for each of the four unit types."""
    test_by_type = predictions.filter("role = 'test'").groupBy("codtyploc")
    return test_by_type.agg(
        *aliased_exprs(
            n_units="count(*)", accuracy="count_if(predicted = codtyploc) / count(*)"
        )
    )


def write_predictions(store: TableStore, predictions: DataFrame) -> DataFrame:
    """Publish the predictions and the ``unit_type_accuracy`` table together, and return the stored predictions."""
    store.replace("unit_type_predictions", predictions)
    stored_predictions = store.read("unit_type_predictions")
    store.replace(ACCURACY_TABLE, accuracy_by_type(stored_predictions))
    store.publish()
    return stored_predictions
