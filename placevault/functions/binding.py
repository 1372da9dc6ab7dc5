"""Let bindings for column expressions, and quoting helpers for SQL expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Reusing a ``Column`` duplicates its expression. That repeats expensive work and gives incorrect
    results for ``aes_encrypt``, which generates a new random IV in every copy. The argument of a
    higher-order function is the only expression Spark never inlines.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def let_sql(name: str, value: str, body: str) -> str:
    """Build the SQL equivalent of :func:`let`, binding ``value`` to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as a SQL literal, escaping ``${variable}`` to prevent substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def type_sql(data_type: DataType) -> str:
    """Render a data type as DDL with quoted field names."""
    match data_type:
        case StructType():
            fields_ddl = ", ".join(
                f"{quoted(f.name)}: {type_sql(f.dataType)}" for f in data_type
            )
            return f"STRUCT<{fields_ddl}>"
        case ArrayType():
            return f"ARRAY<{type_sql(data_type.elementType)}>"
        case MapType():
            return (
                f"MAP<{type_sql(data_type.keyType)}, {type_sql(data_type.valueType)}>"
            )
    return data_type.simpleString()
