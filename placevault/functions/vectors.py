"""One-hot encoding of label indices. An index past the last position yields a zero vector."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, concat, lit, when


def one_hot_array(index: Column, size: int) -> Column:
    """Return a dense ``array<double>`` with 1.0 at ``index``, or null for a null index."""
    zero = lit(0.0)
    prefix = array_repeat(zero, index)
    suffix = array_repeat(zero, size - index)
    return F.slice(concat(prefix, array(lit(1.0)), suffix), 1, size)


def one_hot_text(index: Column, size: int) -> Column:
    """Return a Spark ML sparse vector string like ``(4,[1],[1.0])``, or null for a null index."""
    vector_text = concat(lit(f"({size},["), index.cast("string"), lit("],[1.0])"))
    return when(index < size, vector_text).when(index >= size, lit(f"({size},[],[])"))
