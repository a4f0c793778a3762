"""Internationalised host names: from their ASCII form (``xn--`` labels) to Unicode and back."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package

PREFIX = "xn--"


def decode_label(label: str) -> str:
    """A label starting with ``xn--`` in Unicode (RFC 3492); others, and those that don't decode, unchanged."""
    coded = label[len(PREFIX):]
    if not label.startswith(PREFIX) or not coded or coded.rfind("-") == 0:
        return label
    try:
        text = coded.encode("ascii").decode("punycode")
        text.encode("utf-8")  # half a surrogate pair is no character
        return text
    except UnicodeError:
        return label


def encode_label(label: str) -> str:
    """A label in ASCII: with ``xn--`` if it holds other characters."""
    return label if label.isascii() else PREFIX + label.encode("punycode").decode("ascii")


def _by_label(spark: SparkSession, host: Column, change) -> Column:
    ship_package(spark)

    @F.pandas_udf("string")
    def changed(hosts: pd.Series) -> pd.Series:
        return hosts.map(lambda h: None if h is None else ".".join(map(change, h.split("."))))

    return changed(host)


def unicode_host(spark: SparkSession, host: Column | str) -> Column:
    """The host with each ``xn--`` label decoded. Python work: apply it to distinct hosts, not to pages."""
    return _by_label(spark, F.col(host) if isinstance(host, str) else host, decode_label)


def ascii_host(spark: SparkSession, host: Column | str) -> Column:
    """The host with each label in ASCII."""
    return _by_label(spark, F.col(host) if isinstance(host, str) else host, encode_label)
