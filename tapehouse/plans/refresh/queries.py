"""End-to-end runs of the history jobs, using recorded responses in place of the broker API."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions import aliased_columns, tickers
from tapehouse.functions.quality import finite_or_null
from tapehouse.jobs import fetch
from tapehouse.jobs.reload import OptionReload
from tapehouse.operators import candles, universe
from tapehouse.operators.joins import lookup_join
from tapehouse.plans import AS_OF
from tapehouse.schemas import BAR_VALUE_COLUMNS, REQUEST_COLUMNS
from tapehouse.sources import scratch
from tapehouse.sources.tables import read_table

_FILE_STEM_EXPR = tickers.file_stem("symbol")
