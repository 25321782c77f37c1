"""Parse the live traffic feed: XML snapshots with one ``pm`` element per reading.

Spark's XML reader recovers rows from truncated documents and keeps the last of any repeated child elements. A
snapshot must load completely or not at all, so a Python task extracts the raw strings and Spark casts them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from aforo.functions.numbers import parse_double, parse_whole_number
from aforo.functions.text import WHITESPACE
from aforo.functions.times import local_to_utc, parse_time
from aforo.operators.expand import expand_rows
from aforo.sources.content import repartition_for_parsing, http_failed, open_content
from aforo.sources.tables import READINGS

# Maps each column of a reading to its XML child element.
FEED_ELEMENTS = {
    "fecha_hora": "fecha_hora",
    "idelem": "idelem",
    "descripcion": "descripcion",
    "acceso_asociado": "accesoAsociado",
    "intensidad": "intensidad",
    "ocupacion": "ocupacion",
    "carga": "carga",
    "nivel_servicio": "nivelServicio",
    "intensidad_sat": "intensidadSat",
    "velocidad": "velocidad",
    "error": "error",
    "subarea": "subarea",
    "st_x": "st_x",
    "st_y": "st_y",
}
FEED_COLUMNS = list(FEED_ELEMENTS)
SNAPSHOT_COLUMNS = ["snapshot_id", "zone_id", "fetched_at"]
FEED_READINGS_SCHEMA = f"zone_id bigint, pm_no int, {READINGS.schema}"

_MEASURES = (
    "intensidad",
    "ocupacion",
    "carga",
    "nivel_servicio",
    "intensidad_sat",
    "velocidad",
)
_RAW_FIELDS_SCHEMA = "outcome string, pm_no int, " + ", ".join(
    f"{name} string" for name in FEED_COLUMNS
)
_NULL_READING = (None,) * (1 + len(FEED_COLUMNS))
_CHUNK_SIZE = 1 << 20


def extract_raw_fields(snapshots: DataFrame) -> DataFrame:
    """Extract the fields of each reading as trimmed strings, using '' for missing fields.

    A snapshot without readings produces one row with a null ``pm_no`` and the reason in ``outcome``:
    'http_error', 'no_payload', 'ill_formed' or 'empty'. All other rows are 'loaded'.
    """
    content = [
        col(c) if c in snapshots.columns else lit(None).cast("string")
        for c in ("payload", "path")
    ]
    documents = repartition_for_parsing(snapshots, "snapshot_id")
    return expand_rows(
        documents,
        _iter_raw_fields,
        [http_failed(), *content],
        _RAW_FIELDS_SCHEMA,
        SNAPSHOT_COLUMNS,
    )


def typed_fields(source_zone: str = "UTC") -> dict[str, Column]:
    """Return expressions that parse non-string columns from :func:`extract_raw_fields`. Invalid values become null."""
    return {
        "fecha_hora": local_to_utc(parse_time(col("fecha_hora")), source_zone),
        "idelem": parse_whole_number(col("idelem")),
        **{name: parse_double(col(name)) for name in _MEASURES},
        **{
            name: parse_double(col(name), decimal_comma=True)
            for name in ("st_x", "st_y")
        },
    }


def feed_readings(snapshots: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Return one typed row per reading from a batch or streaming DataFrame of snapshots.

    ``source_zone`` is the time zone of the sensor timestamps, which are converted to UTC.
    """
    raw_readings = extract_raw_fields(snapshots).filter(col("pm_no").isNotNull())
    typed_readings = raw_readings.withColumns(typed_fields(source_zone))
    return typed_readings.select(
        "snapshot_id", "pm_no", "zone_id", "fetched_at", *FEED_COLUMNS
    )


def _iter_raw_fields(
    refused: bool, payload: str | None, path: str | None
) -> Iterator[tuple]:
    if refused or (payload is None and path is None):
        yield "http_error" if refused else "no_payload", *_NULL_READING
        return
    try:
        readings, pm_no = _find_readings(partial(_iter_chunks, payload, path)), 0
    except (ElementTree.ParseError, LookupError, ValueError):
        yield "ill_formed", *_NULL_READING
        return
    for pm_no, reading in enumerate(readings, 1):
        yield "loaded", pm_no, *[
            reading.findtext(tag, "").strip(WHITESPACE)
            for tag in FEED_ELEMENTS.values()
        ]
    if not pm_no:
        yield "empty", *_NULL_READING


def _iter_chunks(payload: str | None, path: str | None) -> Iterator[str | bytes]:
    if path is None:
        yield from (
            payload[start : start + _CHUNK_SIZE]
            for start in range(0, len(payload), _CHUNK_SIZE)
        )
    else:
        with open_content(None, path) as stream:
            yield from iter(partial(stream.read, _CHUNK_SIZE), b"")


def _find_readings(
    read_chunks: Callable[[], Iterator[str | bytes]],
) -> Iterator[ElementTree.Element]:
    """Return the ``pm`` elements in document order. Malformed XML raises before any element is yielded.

    Large documents are validated in a separate pass to avoid holding the whole tree in memory.
    """
    first_chunks = list(islice(read_chunks(), 2))
    if len(first_chunks) == 1:
        return ElementTree.fromstring(first_chunks[0]).iter("pm")
    ElementTree.fromstringlist(read_chunks(), ElementTree.XMLParser(target=object()))
    return _stream_readings(read_chunks())


def _stream_readings(chunks: Iterator[str | bytes]) -> Iterator[ElementTree.Element]:
    def iter_events() -> Iterator[tuple[str, ElementTree.Element]]:
        parser = ElementTree.XMLPullParser(["start", "end"])
        for chunk in chunks:
            parser.feed(chunk)
            yield from parser.read_events()
        parser.close()
        yield from parser.read_events()

    depth = 0
    for event, element in iter_events():
        if element.tag == "pm":
            depth += 1 if event == "start" else -1
            if not depth:
                yield from element.iter("pm")
                element.clear()
