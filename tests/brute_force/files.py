"""Reference implementations of the queries on downloaded files. Each public function is named after its query."""

import codecs
import hashlib
import io
import re
import zipfile
from collections import Counter
from datetime import datetime
from functools import cache
from itertools import groupby, pairwise
from urllib.parse import urlsplit

from aforo.sources.legacy_text import guess_charset
from tests.brute_force.parsing import split_csv, to_double, to_integer, to_time
from tests.support import group_rows, stored

_NULLS = {"", "NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null", "None"}


def format_of(url):
    return next(
        (name for name in ("CSV", "ZIP") if f".{name}?" in url.upper() + "?"), "UNKNOWN"
    )


def sanitize_name(text):
    runs = groupby(
        text.strip(), key=lambda character: character.isalnum() or character in "_-."
    )
    return "".join("".join(run) if is_safe else "_" for is_safe, run in runs)[:200]


def type_of(texts):
    def infer_type(text):
        if text.lower() in ("true", "false"):
            return "boolean"
        if to_double(text) is None or re.match(r"[+-]?0\d", text):
            return "string"
        return (
            "double"
            if set(text) & set(".eE")
            else "string" if to_integer(text) is None else "bigint"
        )

    return _common_type({infer_type(text) for text in texts})


def _common_type(types):
    return (
        types.pop()
        if len(types) == 1
        else "double" if types == {"bigint", "double"} else "string"
    )


def _decode(content):
    if content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return "utf-16", True, content.decode("utf-16", "replace")
    body = content.removeprefix(codecs.BOM_UTF8)
    try:
        return "utf-8", body != content, body.decode()
    except UnicodeDecodeError:
        return "latin-1", body != content, body.decode("latin-1")


def _read_source(content, detect_charset=False):
    encoding, has_bom, text = _decode(content)
    if detect_charset and encoding == "latin-1":
        raw = text.encode("latin-1")
        text = raw.decode(guess_charset(io.BytesIO(raw), b"").charset, "replace")
    first_line = next(
        (line for line in re.split("\r?\n", re.sub('"[^"]*"', "q", text)) if line), ""
    )
    delimiter = (
        sorted(";,\t|", key=first_line.count, reverse=True)[0] if first_line else None
    )
    header, *records = split_csv(text, delimiter) or [[]]
    names, name_counts = [], Counter()
    for index, raw_name in enumerate(header):
        name = raw_name or f"Unnamed: {index}"
        names.append(f"{name}.{name_counts[name]}" if name_counts[name] else name)
        name_counts[name] += 1
    valid_records = {
        record_no: [None if field in _NULLS else field for field in record]
        + [None] * (len(header) - len(record))
        for record_no, record in enumerate(records, 1)
        if len(record) <= len(header)
    }
    return {
        "content": content,
        "n_bytes": len(content),
        "encoding": encoding,
        "has_bom": has_bom,
        "delimiter": delimiter,
        "n_columns": len(header),
        "names": tuple(names),
        "kept": valid_records,
        "overlong": {
            record_no: record
            for record_no, record in enumerate(records, 1)
            if record_no not in valid_records
        },
        "columns": [
            [row[i] for row in valid_records.values() if row[i] is not None]
            for i in range(len(header))
        ],
    }


def _unzip(payload):
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        return [
            (entry_no, m.filename, archive.read(m))
            for entry_no, m in enumerate(archive.infolist(), 1)
        ]
    except zipfile.BadZipFile:
        return None


def _convert(download):
    file_format = format_of(download["url"])
    is_http_error = download["http_status"] >= 400
    payload = None if is_http_error else download["payload"]
    entries = _unzip(payload) if payload is not None and file_format == "ZIP" else []
    contents = [
        (entry_no, content)
        for entry_no, name, content in entries or []
        if name[-4:].lower() == ".csv"
    ]
    if payload is not None and file_format == "CSV":
        contents = [(0, payload)]
    sources = [
        download | {"entry_no": entry_no} | _read_source(content)
        for entry_no, content in contents
    ]
    n_tables = sum(bool(source["names"]) for source in sources)
    error_conditions = {
        "http_error": is_http_error,
        "not_landed": payload is None,
        "unsupported": file_format == "UNKNOWN",
        "empty_csv": file_format == "CSV" and not n_tables,
        "bad_zip": entries is None,
        "no_csv": not sources,
    }
    reason = next((name for name, applies in error_conditions.items() if applies), "")
    return download | {
        "format": file_format,
        "bytes": len(payload or b""),
        "sha256": "" if payload is None else hashlib.sha256(payload).hexdigest(),
        "status": "error" if reason else "converted",
        "reason": reason,
        "n_tables": n_tables,
        "n_failed": len(sources) - n_tables,
        "n_rows": sum(len(source["kept"]) for source in sources),
        "n_rejected": sum(len(source["overlong"]) for source in sources),
        "entries": entries or [],
        "sources": sources,
    }


@cache
def _group_downloads_by_url(data_dir):
    """Return the converted downloads grouped by URL, oldest first within each group."""
    downloads = sorted(
        stored(data_dir, "portal_files"), key=lambda download: download["file_id"]
    )
    return list(group_rows(map(_convert, downloads), "url").values())


def landed_files_convert(data_dir):
    return [history[-1] for history in _group_downloads_by_url(data_dir)]


def stream_file_conversion(data_dir):
    return [
        history[-1] | {"n_downloads": len(history)}
        for history in _group_downloads_by_url(data_dir)
    ]


def convert_resume(data_dir):
    for history in _group_downloads_by_url(data_dir):
        first_run = [
            {"status": None},
            *(d for d in history if d["fetched_at"] < datetime(2025, 7, 5)),
        ][-1]
        if first_run["status"] == "converted":
            action = (
                "skipped" if first_run["sha256"] == history[-1]["sha256"] else "changed"
            )
        else:
            action = "retried" if first_run["status"] else "new"
        yield history[-1] | {"first_status": first_run["status"], "action": action}


def archive_entries(data_dir):
    for download in landed_files_convert(data_dir):
        for entry_no, name, content in download["entries"]:
            is_csv = name[-4:].lower() == ".csv"
            yield {
                "file_id": download["file_id"],
                "entry_no": entry_no,
                "entry_name": name,
                "n_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
                "is_csv": is_csv,
                "parquet_name": (
                    sanitize_name(name.split("/")[-1][:-4]) + ".parquet"
                    if is_csv
                    else None
                ),
            }


def resource_output_names(data_dir):
    rows = []
    for download in landed_files_convert(data_dir):
        name = sanitize_name(
            ["recurso", *filter(None, urlsplit(download["url"]).path.split("/"))][-1]
        )
        parquet_name = None
        if download["format"] == "CSV":
            name += "" if name[-4:].lower() == ".csv" else ".csv"
            parquet_name = (
                sanitize_name("".join("".join(name.split(".csv")).split(".CSV")))
                + ".parquet"
            )
        rows.append(download | {"local_name": name, "parquet_name": parquet_name})
    name_counts = Counter(row["parquet_name"] for row in rows if row["parquet_name"])
    return [row | {"n_sharing": name_counts.get(row["parquet_name"])} for row in rows]


def csv_dialect_profile(data_dir):
    return [
        source
        for download in landed_files_convert(data_dir)
        for source in download["sources"]
    ]


def csv_records(data_dir):
    for source in csv_dialect_profile(data_dir):
        for record_no, fields in source["kept"].items():
            yield source | {"record_no": record_no, "fields": fields}


def csv_rejected_records(data_dir):
    for source in csv_dialect_profile(data_dir):
        for record_no, fields in source["overlong"].items():
            yield source | {
                "record_no": record_no,
                "n_fields": len(fields),
                "fields": fields,
            }


def csv_column_types(data_dir):
    for source in csv_dialect_profile(data_dir):
        for column_no, (name, texts) in enumerate(
            zip(source["names"], source["columns"]), 1
        ):
            counts = {
                "n_values": len(texts),
                "n_nulls": len(source["kept"]) - len(texts),
                "texts": texts,
            }
            yield source | counts | {
                "column_no": column_no,
                "column_name": name,
                "data_type": type_of(texts),
            }


def csv_schema_drift(data_dir):
    for history in _group_downloads_by_url(data_dir):
        versions = [
            d["sources"][0] for d in history if d["format"] == "CSV" and d["n_tables"]
        ]
        for previous, current in pairwise(versions):
            old_schema, new_schema = (
                dict(zip(source["names"], map(type_of, source["columns"])))
                for source in (previous, current)
            )
            for name in old_schema | new_schema:
                if old_schema.get(name) != new_schema.get(name):
                    yield current | {
                        "column_name": name,
                        "previous_file_id": previous["file_id"],
                        "change": (
                            "added"
                            if name not in old_schema
                            else "removed" if name not in new_schema else "retyped"
                        ),
                        "old_type": old_schema.get(name),
                        "new_type": new_schema.get(name),
                    }


def format_guide_audit(data_dir):
    for source in csv_dialect_profile(data_dir):
        if source["names"]:
            columns = source["columns"]
            n_local_date_columns = sum(
                any(re.match(r"\d\d?/\d\d?/\d{4}", text) for text in texts)
                for texts in columns
            )
            n_mixed_columns = sum(
                len({not re.fullmatch(r"[+-]?\d+([.,]\d+)?", t) for t in texts}) == 2
                for texts in columns
            )
            is_utf8 = source["encoding"] == "utf-8"
            is_comma = source["delimiter"] == "," or len(columns) == 1
            yield source | {
                "is_utf8": is_utf8,
                "is_comma": is_comma,
                "n_local_date_columns": n_local_date_columns,
                "n_mixed_columns": n_mixed_columns,
                "compliant": is_utf8
                and is_comma
                and not n_local_date_columns
                and not n_mixed_columns,
            }


def csv_union_by_header(data_dir):
    for names, sources in group_rows(csv_dialect_profile(data_dir), "names").items():
        if names:
            first_source_key = min(
                (source["file_id"], source["entry_no"]) for source in sources
            )
            columns = zip(*(source["columns"] for source in sources))
            yield {
                "first_file_id": first_source_key[0],
                "first_entry_no": first_source_key[1],
                "column_names": names,
                "data_types": [
                    _common_type({type_of(texts) for texts in column if texts})
                    for column in columns
                ],
                "n_sources": len(sources),
                "n_rows": sum(len(source["kept"]) for source in sources),
            }


def downloads_land(data_dir):
    for history in _group_downloads_by_url(data_dir):
        for index, download in enumerate(history):
            is_duplicate = download["sha256"] in [
                previous["sha256"] for previous in history[:index]
            ]
            outcome = (
                ("cached" if is_duplicate else "downloaded")
                if download["sha256"]
                else download["reason"]
            )
            yield download | {"outcome": outcome, "is_current": download is history[-1]}


def _normalize_decimal_separators(texts):
    if all(re.fullmatch(r"\d\d?/.*\d", text) and to_time(text) for text in texts):
        return {
            text: (to_time(text) if " " in text else to_time(text).date()).isoformat()
            for text in texts
        }
    is_numeric = all(re.fullmatch("[+-]?[0-9]+(,[0-9]+)?", text) for text in texts)
    return {text: text.replace(",", ".") if is_numeric else text for text in texts}


def csv_guide_republish(data_dir):
    for source in csv_dialect_profile(data_dir):
        parsed = _read_source(source["content"], detect_charset=True)
        value_maps = [
            _normalize_decimal_separators(texts) for texts in parsed["columns"]
        ]
        for record_no, fields in parsed["kept"].items():
            yield source | {
                "record_no": record_no,
                "fields": [
                    value_map.get(text) for value_map, text in zip(value_maps, fields)
                ],
            }


def csv_record_changes(data_dir):
    for history in _group_downloads_by_url(data_dir):
        versions = [
            d["sources"][0] for d in history if d["format"] == "CSV" and d["n_tables"]
        ]
        for previous, current in pairwise(versions):
            common_columns = [
                name
                for name in dict.fromkeys(current["names"])
                if name in previous["names"]
            ]
            old_counts, new_counts = (
                Counter(
                    tuple(row[source["names"].index(name)] for name in common_columns)
                    for row in source["kept"].values()
                )
                for source in (previous, current)
            )
            for fields in old_counts | new_counts if common_columns else ():
                if old_counts[fields] != new_counts[fields]:
                    yield current | {
                        "previous_file_id": previous["file_id"],
                        "column_names": common_columns,
                        "fields": fields,
                        "change": (
                            "added"
                            if new_counts[fields] > old_counts[fields]
                            else "removed"
                        ),
                        "n_before": old_counts[fields],
                        "n_after": new_counts[fields],
                    }
