"""Encode and decode class labels in the formats that training frameworks expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelweir.options import LABEL_MODES, require_choice


def encode_label(label: Column, n_classes: Column, label_mode: str) -> Column:
    """Encode the label as an int ('int'), a float ('binary') or a one-hot array of floats ('categorical')."""
    require_choice("label_mode", label_mode, LABEL_MODES)
    if label_mode == "categorical":
        return F.transform(
            F.sequence(F.lit(0), n_classes - 1),
            lambda class_idx: (class_idx == label).cast("float"),
        )
    return label.cast("float" if label_mode == "binary" else "int")


def decode_one_hot(values: Column) -> Column:
    """Return the zero-based class index of a one-hot array, or null if the array is not one-hot."""
    nonzero_values = F.filter(values, lambda value: ~value.eqNullSafe(0))
    return F.when(
        nonzero_values == F.array(F.lit(1.0)), F.array_position(values, 1.0) - 1
    ).cast("int")
