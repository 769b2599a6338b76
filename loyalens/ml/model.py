"""The common model representation and its Parquet model store.

Newly trained and deployed models share one representation, so the same code saves, scores and explains
both. Models are stored as plain data that any Parquet reader can open. Each model has one header row,
followed by separate rows for its trees, so that no single value grows with the size of a forest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
)

from loyalens.ml.encoding import InputFeature
from loyalens.ml.trees import Tree
from loyalens.schemas import Table, struct_of
from loyalens.sources import files
from loyalens.sources.tables import write_parquet

_INPUT_SCHEMA = struct_of(
    feature=StringType(),
    source_column=StringType(),
    category=StringType(),
    center=DoubleType(),
    spread=DoubleType(),
)
_NODE_SCHEMA = struct_of(
    input_no=IntegerType(),
    threshold=DoubleType(),
    left_no=IntegerType(),
    right_no=IntegerType(),
    leaf_value=DoubleType(),
)
MODEL_SCHEMA = struct_of(
    model_name=StringType(),
    inputs=ArrayType(_INPUT_SCHEMA),
    intercept=DoubleType(),
    weights=ArrayType(DoubleType()),
    trees=ArrayType(ArrayType(_NODE_SCHEMA)),
    centroids=ArrayType(ArrayType(DoubleType())),
    outputs_probability=BooleanType(),
    tree_no=IntegerType(),
)
SAVED_MODELS = Table(
    "saved_models", "models", MODEL_SCHEMA, key=("model_name", "tree_no")
)


@dataclass(frozen=True, eq=False)
class Model:
    """A trained model and its preprocessing parameters.

    The *raw output* is the sum of the intercept, the weighted inputs and one leaf value per tree. For a churn
    model this is log-odds, unless ``outputs_probability`` is set, as it is for a random forest. A
    segmentation model has only centroids.
    """

    inputs: Sequence[InputFeature]
    intercept: float = 0.0
    weights: Sequence[float] = ()
    trees: Sequence[Tree] = ()
    centroids: Sequence[Sequence[float]] = ()
    outputs_probability: bool = False


def _serialize_tree(name: str, tree_no: int, tree: Tree, schema: pa.Schema) -> pa.Table:
    is_leaf = tree.input_no < 0
    fields = [pa.array(column, mask=is_leaf) for column in tree[:-1]] + [
        pa.array(tree.leaf_value, mask=~is_leaf)
    ]
    nodes = pa.ListArray.from_arrays(
        [0, len(is_leaf)], pa.StructArray.from_arrays(fields, Tree._fields)
    )
    trees = pa.ListArray.from_arrays([0, 1], nodes).cast(schema.field("trees").type)
    row = pa.Table.from_pylist([{"model_name": name, "tree_no": tree_no}], schema)
    return row.set_column(schema.get_field_index("trees"), schema.field("trees"), trees)


def save_model(spark: SparkSession, model: Model, store: str, name: str) -> None:
    """Write the model to ``<store>/<name>``, overwriting any existing model with that name."""
    if not name.isidentifier() or name.startswith("_"):
        raise ValueError(
            f"{name!r} cannot name a model: use a letter, then letters, digits and '_'."
        )
    header = {
        "model_name": name,
        "inputs": [feature._asdict() for feature in model.inputs],
        "intercept": model.intercept,
        "weights": list(model.weights),
        "trees": [],
        "centroids": [list(centroid) for centroid in model.centroids],
        "outputs_probability": model.outputs_probability,
    }
    schema = to_arrow_schema(MODEL_SCHEMA)
    tree_rows = [
        _serialize_tree(name, tree_no, tree, schema)
        for tree_no, tree in enumerate(model.trees)
    ]
    table = pa.concat_tables([pa.Table.from_pylist([header], schema), *tree_rows])
    write_parquet(spark.createDataFrame(table, MODEL_SCHEMA), f"{store}/{name}")


def _deserialize_model(table: pa.Table, name: str, store: str) -> Model:
    headers = (
        table.drop_columns("trees").filter(pc.is_null(table["tree_no"])).to_pylist()
    )
    if not headers:
        raise files.MissingInputError(
            f"Model {name!r} is missing from {store}. Train or deploy it first."
        )
    if len(headers) > 1:
        raise ValueError(f"{store} holds several models named {name!r}.")
    (header,) = headers
    trees = [
        Tree.from_nodes(
            *[
                nodes.values.field(field).to_numpy(zero_copy_only=False)
                for field in Tree._fields
            ]
        )
        for nodes in pc.list_flatten(
            table.sort_by("tree_no", null_placement="at_start")["trees"]
        )
    ]
    return Model(
        inputs=[InputFeature(**feature) for feature in header["inputs"]],
        intercept=header["intercept"],
        weights=header["weights"],
        trees=trees,
        centroids=header["centroids"],
        outputs_probability=bool(header["outputs_probability"]),
    )


def _read_model_rows(
    spark: SparkSession, store: str, names: Sequence[str]
) -> DataFrame:
    if not files.exists(spark, store):
        raise files.MissingInputError(
            f"Model {names[0]!r} is missing: there is no model store at {store}."
        )
    models_df = spark.read.schema(MODEL_SCHEMA).parquet(store, recursiveFileLookup=True)
    return models_df.where(F.col("model_name").isin(*names))


def load_models(spark: SparkSession, store: str, *names: str) -> list[Model]:
    """Load models by name from a directory written by ``save_model``, or from a single table of several models."""
    table = _read_model_rows(spark, store, names).toArrow()
    return [
        _deserialize_model(
            table.filter(pc.equal(table["model_name"], name)), name, store
        )
        for name in names
    ]


def load_model(spark: SparkSession, store: str, name: str) -> Model:
    return load_models(spark, store, name)[0]


def read_coefficients(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read a stored linear model as one ``coefficient`` row per ``feature``, plus a row for ``intercept``."""
    terms_sql = "arrays_zip(array_append(inputs.feature, 'intercept'), array_append(weights, intercept))"
    return _read_model_rows(spark, store, [name]).selectExpr(
        f"inline({terms_sql}) AS (feature, coefficient)"
    )
