"""Quote Spark SQL identifiers and literals for table definitions and stored checks."""

import re
from datetime import date, datetime
from decimal import Decimal

Scalar = str | bool | int | float | Decimal | date | datetime


def identifier(name: str) -> str:
    """Quote a single identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """A dotted name such as `schema.table`, each part quoted."""
    return ".".join(map(identifier, name.split(".")))


def literal(value: Scalar) -> str:
    """Format a Python scalar as a Spark SQL literal."""
    match value:
        case str():
            # Escape quotes and backslashes, and prevent Spark's ${variable} substitution.
            escaped = re.sub(r"['\\]|(?<=\$)\{", r"\\\g<0>", value)
            return f"'{escaped}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value}'"
        case bool() | int() | float() | Decimal():
            return str(value)
    raise TypeError(f"cannot write {value!r} as a SQL constant")
