"""Classification of geocoding provider replies, as native JSON expressions.

Outcomes are ``ok``, ``not_found`` (the provider answered that it has nothing) and
``error`` (failed request or unreadable body).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, NOT_FOUND, ERROR, UNRESOLVED = "ok", "not_found", "error", "unresolved"

ADDRESS_SUFFIX = "DF, Brazil"


def is_json(body: Column) -> Column:
    """Whether the whole text is one JSON value. Spark's readers stop after the first value,
    so the text is read as the only element of a list."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def is_json_object(body: Column) -> Column:
    return is_json(body) & F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def is_json_array(body: Column) -> Column:
    return F.coalesce(F.json_array_length(body).isNotNull(), F.lit(False))


def address_outcome(status: Column, body: Column) -> Column:
    """Postcode-to-address reply: an ``erro`` key of any value means not found."""
    keys = F.json_object_keys(body)
    return (
        F.when((status != 200) | ~is_json_object(body), F.lit(ERROR))
        .when(F.array_contains(keys, "erro"), F.lit(NOT_FOUND))
        .otherwise(F.lit(OK))
    )


def address_query(street: Column, city: Column, suffix: str = ADDRESS_SUFFIX) -> Column:
    """'street, city, DF, Brazil' with a missing part written empty, comma kept."""
    return F.concat_ws(", ", F.coalesce(street, F.lit("")), F.coalesce(city, F.lit("")), F.lit(suffix))


def number(text: Column) -> Column:
    """A number in plain or exponent notation; null for ``NaN``, ``1.5d`` and other text."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def json_text(body: Column, path: str) -> Column:
    """Text of a JSON field; JSON null and absent fields are null."""
    return F.get_json_object(body, path)


def feature_parts(status: Column, body: Column) -> tuple[Column, Column, Column]:
    """Direct geocoder GeoJSON reply: (outcome, lat, lon). The first feature's point
    is [lon, lat]; the pair is swapped to latitude, longitude."""
    features = F.get_json_object(body, "$.features")
    n_features = F.json_array_length(features)
    coords = F.from_json(
        F.get_json_object(body, "$.features[0].geometry.coordinates"), "array<double>"
    )
    lon = F.get(coords, 0)
    lat = F.get(coords, 1)
    outcome = (
        F.when((status != 200) | ~is_json(body), F.lit(ERROR))
        .when(F.coalesce(n_features, F.lit(0)) == 0, F.lit(NOT_FOUND))
        .when(lat.isNull() | lon.isNull(), F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    keep = outcome == OK
    return outcome, F.when(keep, lat), F.when(keep, lon)


def place_parts(status: Column, body: Column) -> tuple[Column, Column, Column, Column]:
    """Address-search reply: (hits, outcome, lat, lon) from the first hit only."""
    hits = F.when(is_json(body), F.json_array_length(body))
    lat = number(F.get_json_object(body, "$[0].lat"))
    lon = number(F.get_json_object(body, "$[0].lon"))
    outcome = (
        F.when((status != 200) | hits.isNull(), F.lit(ERROR))
        .when(hits == 0, F.lit(NOT_FOUND))
        .when(lat.isNull() | lon.isNull(), F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    keep = outcome == OK
    return hits, outcome, F.when(keep, lat), F.when(keep, lon)
