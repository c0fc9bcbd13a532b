"""Letting a query answer with no rows where the job behind it would stop."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.features.sets import MissingClassError
from wheelsdown.sources.tables import create_literal_table

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def return_empty_if_class_missing(schema: str) -> Callable[[Query], Query]:
    """Make a query return an empty table of this schema where its job would stop for lack of a class."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except MissingClassError as error:
                log.warning("%s has no rows: %s", query.__name__, error)
                return create_literal_table(spark, [], schema)

        return guarded

    return decorate
