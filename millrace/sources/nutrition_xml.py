"""Parser that converts nutrition XML documents into nested structs of raw strings.

Spark's `from_xml` does not validate the root tag or trailing content, matches tags case-insensitively,
and keeps only one of two duplicate tags. Each of these affects whether a file is valid to load, so a
small Arrow UDF parses the XML instead. Type casting and validation stay in Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nutrients required for every food. Their XML tags use hyphens instead of underscores.
NUTRIENTS = (
    "total_fat",
    "saturated_fat",
    "cholesterol",
    "sodium",
    "carb",
    "fiber",
    "protein",
)
_NUTRIENT_TAGS = {name: name.replace("_", "-") for name in NUTRIENTS}

_DYNAMIC_TAGS_SCHEMA = "array<struct<tag: string, text: string, units: string>>"
FOOD_SCHEMA = (
    "struct<name: string, mfr: string, serving: string, serving_units: string,"
    " calories_total: string, calories_fat: string,"
    f" {', '.join(f'{name}: string' for name in NUTRIENTS)},"
    f" vitamins: {_DYNAMIC_TAGS_SCHEMA}, minerals: {_DYNAMIC_TAGS_SCHEMA}>"
)
DOCUMENT_SCHEMA = f"daily_values {_DYNAMIC_TAGS_SCHEMA}, foods array<{FOOD_SCHEMA}>"

# Bytes of XML to parse per output batch. The parsed Python objects use several times as much memory.
_SLICE_BYTES = 256 * 1024

# Bytes of XML per Arrow input batch. Spark defaults to tens of megabytes, held in memory in several copies.
_BATCH_BYTES = 3 * 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Files over the limit are not split."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def parse_nutrition_document(body: Column) -> Column:
    """Parse XML into `DOCUMENT_SCHEMA`, returning null unless it is a well-formed nutrition document.

    Elements that are missing or duplicated under their parent become null, and empty elements become
    empty strings. Invalid UTF-8 is treated as malformed.
    """
    schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_nutrition_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            for chunk in _slices(bodies):
                yield pa.array(
                    [_document(xml_bytes) for xml_bytes in chunk], arrow_type
                )

    return parse_nutrition_xml(body.cast("binary"))


def _slices(bodies: pa.Array) -> Iterator[list[bytes]]:
    """Yield chunks of bodies in order, flushing once a chunk reaches `_SLICE_BYTES`. Nulls become empty bytes."""
    chunk, size_bytes = [], 0
    for body in bodies:
        chunk.append(body.as_py() or b"")
        size_bytes += len(chunk[-1])
        if size_bytes >= _SLICE_BYTES:
            yield chunk
            chunk, size_bytes = [], 0
    if chunk:
        yield chunk


def _document(body: bytes) -> dict | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    root = builder.close()
    if root.tag != "nutrition":
        return None
    return {
        "daily_values": _parse_dynamic_tags(
            _get_children_by_tag(root).get("daily-values")
        ),
        "foods": [
            _parse_food(_get_children_by_tag(child))
            for child in root
            if child.tag == "food"
        ],
    }


def _parse_food(parts: dict[str, Element | None]) -> dict:
    return {
        "name": _get_text(parts.get("name")),
        "mfr": _get_text(parts.get("mfr")),
        "serving": _get_text(parts.get("serving")),
        "serving_units": _get_attribute(parts.get("serving"), "units"),
        "calories_total": _get_attribute(parts.get("calories"), "total"),
        "calories_fat": _get_attribute(parts.get("calories"), "fat"),
        **{name: _get_text(parts.get(tag)) for name, tag in _NUTRIENT_TAGS.items()},
        "vitamins": _parse_dynamic_tags(parts.get("vitamins")),
        "minerals": _parse_dynamic_tags(parts.get("minerals")),
    }


def _get_children_by_tag(parent: Element) -> dict[str, Element | None]:
    children: dict[str, Element | None] = {}
    for child in parent:
        children[child.tag] = None if child.tag in children else child
    return children


def _parse_dynamic_tags(parent: Element | None) -> list[tuple] | None:
    if parent is None:
        return None
    return [
        (tag, _get_text(child), _get_attribute(child, "units"))
        for tag, child in _get_children_by_tag(parent).items()
    ]


def _get_text(element: Element | None) -> str | None:
    if element is None:
        return None
    return "".join(
        [element.text or "", *[child.tail or "" for child in element]]
    ).strip()


def _get_attribute(element: Element | None, name: str) -> str | None:
    return None if element is None else element.get(name)
