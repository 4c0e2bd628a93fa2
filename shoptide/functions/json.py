"""Reading one JSON value per message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json(messages: DataFrame, *columns: str, name: str = "_v") -> DataFrame:
    """``columns`` and the text in ``value`` as a variant; null unless it is one JSON value.

    The parser stops after the first value and ignores what follows.  Read as the
    first item of a list that must end with a known number, text after the value
    becomes an error or moves that number away.
    """
    listed = messages.select(
        *columns, F.expr("try_parse_json(concat('[', value, ',7]'))").alias("_listed")
    )
    alone = F.expr("try_variant_get(_listed, '$[1]', 'int')") == 7
    return listed.select(*columns, F.when(alone, F.expr("try_variant_get(_listed, '$[0]', 'variant')")).alias(name))


def checked(column: Column) -> Column:
    """``column``, computed once a message even where rows are filtered by it.

    Spark moves a filter below the columns that it uses and repeats their expressions
    there, which would parse a message again for each of them.  It can't do so with
    the items of an array.
    """
    return F.explode(F.array(column))
