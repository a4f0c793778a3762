"""SQL functions for the coordinate transforms.

``register(spark)`` creates temporary SQL functions, so SQL users can call
the same parsing and reprojection as the DataFrame API on their own tables:

* ``dutch_number(s)``: Dutch-formatted text to DOUBLE
* ``comma_decimal(s)``: decimal-comma text to DOUBLE
* ``decimal_year(s)``: year text to INT
* ``rd_to_lat(x, y)``, ``rd_to_lon(x, y)``: RD metres to WGS84 degrees
* ``wgs84_to_rd_x(lat, lon)``, ``wgs84_to_rd_y(lat, lon)``: degrees to RD metres

They are SQL-bodied functions: the analyzer inlines their bodies, so they
run as built-in expressions in generated code, not as Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.functions import geo

FUNCTIONS: dict[str, tuple[str, str, str]] = {
    "dutch_number": ("s STRING", "DOUBLE", geo.dutch_number_sql("s")),
    "comma_decimal": ("s STRING", "DOUBLE", geo.comma_decimal_sql("s")),
    "decimal_year": ("s STRING", "INT", geo.decimal_year_sql("s")),
    "rd_to_lat": ("x DOUBLE, y DOUBLE", "DOUBLE", geo.rd_lat_sql("x", "y")),
    "rd_to_lon": ("x DOUBLE, y DOUBLE", "DOUBLE", geo.rd_lon_sql("x", "y")),
    "wgs84_to_rd_x": ("lat DOUBLE, lon DOUBLE", "DOUBLE", geo.wgs_x_sql("lat", "lon")),
    "wgs84_to_rd_y": ("lat DOUBLE, lon DOUBLE", "DOUBLE", geo.wgs_y_sql("lat", "lon")),
}


def register(spark: SparkSession) -> None:
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
