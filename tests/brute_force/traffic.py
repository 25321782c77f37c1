"""Reference implementations of traffic queries not expressible in SQL. Each public function is named after its query."""

import io
import math
import re
import zipfile
from collections import Counter
from datetime import date, datetime
from functools import cache
from itertools import combinations
from statistics import fmean
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.parsing import (
    split_csv,
    to_double,
    to_integer,
    to_time,
    to_whole,
)
from tests.support import group_rows, stored

_TYPED_FIELDS = {
    "fecha_hora": to_time,
    "idelem": to_whole,
    **dict.fromkeys(
        [
            "intensidad",
            "ocupacion",
            "carga",
            "nivel_servicio",
            "intensidad_sat",
            "velocidad",
        ],
        to_double,
    ),
    **dict.fromkeys(["st_x", "st_y"], lambda text: to_double(text.replace(",", "."))),
}
_TEXT_FIELDS = ["descripcion", "acceso_asociado", "error", "subarea"]
_ATTRIBUTES = ["descripcion", "cod_cent", "distrito", "barrio"]


def _child_text(element, column):
    tag = (
        column
        if column in ("fecha_hora", "st_x", "st_y")
        else re.sub("_(.)", lambda m: m[1].upper(), column)
    )
    child = next((node for node in element.childNodes if node.nodeName == tag), None)
    text_parts = (
        [node.data for node in child.childNodes if isinstance(node, minidom.Text)]
        if child
        else []
    )
    return "".join(text_parts).strip()


@cache
def _parse_snapshots(data_dir):
    snapshots = stored(data_dir, "feed_snapshots")
    for snapshot in snapshots:
        elements = []
        outcome = "http_error" if snapshot["http_status"] >= 400 else "no_payload"
        if snapshot["http_status"] < 400 and snapshot["payload"] is not None:
            try:
                elements = minidom.parseString(
                    snapshot["payload"]
                ).getElementsByTagName("pm")
                outcome = "loaded" if elements else "empty"
            except ExpatError:
                outcome = "ill_formed"
        rows = []
        for pm_no, element in enumerate(elements, 1):
            raw_values = {
                name: _child_text(element, name)
                for name in [*_TYPED_FIELDS, *_TEXT_FIELDS]
            }
            typed_values = {
                name: parse(raw_values[name]) for name, parse in _TYPED_FIELDS.items()
            }
            rows.append(
                snapshot
                | raw_values
                | typed_values
                | {"pm_no": pm_no, "texts": raw_values}
            )
        snapshot.update(outcome=outcome, rows=rows, n_rows=len(rows))
    return snapshots


def _non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def feed_ingest(data_dir):
    return [row for snapshot in _parse_snapshots(data_dir) for row in snapshot["rows"]]


def stream_feed_ingest(data_dir):
    return feed_ingest(data_dir)


def feed_ingest_report(data_dir):
    return [
        s | {"last_time": max(_non_null_values(s["rows"], "fecha_hora"), default=None)}
        for s in _parse_snapshots(data_dir)
    ]


def feed_field_audit(data_dir):
    for zone_id, rows in group_rows(feed_ingest(data_dir), "zone_id").items():
        for name in _TYPED_FIELDS:
            invalid_counts = Counter(
                row["texts"][name] for row in rows if row[name] is None
            )
            yield {
                "zone_id": zone_id,
                "field_name": name,
                "n_read": len(_non_null_values(rows, name)),
                "n_missing": invalid_counts.pop("", 0),
                "n_unreadable": invalid_counts.total(),
                "top_bad_text": max(
                    sorted(invalid_counts), key=invalid_counts.get, default=None
                ),
            }


def feed_validate_snapshots(data_dir):
    for snapshot in _parse_snapshots(data_dir):
        rows = snapshot["rows"]
        failures = {
            "fecha_hora_not_null": len(rows)
            - len(_non_null_values(rows, "fecha_hora")),
            "ocupacion_range": sum(
                not 0 <= value <= 100 for value in _non_null_values(rows, "ocupacion")
            ),
            "nivel_servicio_range": sum(
                not 0 <= value <= 3
                for value in _non_null_values(rows, "nivel_servicio")
            ),
            "row_count": int(not 1 <= len(rows) <= 50_000),
        }
        for name, n_failed in failures.items():
            yield snapshot | {
                "check_name": name,
                "n_failed": n_failed,
                "passed": n_failed == 0,
            }


def feed_replace_current(data_dir):
    for snapshots in group_rows(
        (s for s in _parse_snapshots(data_dir) if s["rows"]), "zone_id"
    ).values():
        yield from max(snapshots, key=lambda s: (s["fetched_at"], s["snapshot_id"]))[
            "rows"
        ]


def feed_upsert(data_dir):
    def version_sort_key(row):
        return [
            (row[c] is not None, row[c])
            for c in ("fetched_at", "intensidad", "ocupacion", "nivel_servicio")
        ]

    rows = [row | {"origin": "stored"} for row in stored(data_dir, "traffic_readings")]
    rows += [row | {"origin": "inserted"} for row in feed_ingest(data_dir)]
    for key, versions in group_rows(rows, "idelem", "fecha_hora").items():
        if None not in key:
            origins = {row["origin"] for row in versions}
            yield max(versions, key=version_sort_key) | {
                "origin": origins.pop() if len(origins) == 1 else "matched"
            }


def _parse_month(pattern, file_name):
    match = re.search(pattern, file_name)
    return (
        date(int(match["year"]), int(match["month"]), 1)
        if match and 1 <= int(match["month"]) <= 12
        else None
    )


def _map_records_to_header(header, records):
    """Yield ``(record_no, {column: value})``, skipping records with extra fields. Empty or missing fields are None."""
    for record_no, record in enumerate(records, 1):
        if len(record) <= len(header):
            padded = record + [""] * len(header)
            yield record_no, {
                name: padded[header.index(name)] or None for name in header
            }


@cache
def _parse_point_lists(data_dir):
    point_lists = stored(data_dir, "point_files")
    for point_list in point_lists:
        text = (point_list["payload"] or "").encode().decode("utf-8-sig")
        header, *records = split_csv(
            text, ";" if ";" in text.lstrip("\r\n").split("\n")[0] else ","
        ) or [[]]
        key_column = next((name for name in ("id", "idelem") if name in header), None)
        point_list["list_month"] = _parse_month(
            r"(?P<year>\d{4})-(?P<month>\d\d)", point_list["file_name"]
        )
        rows = []
        for record_no, fields in _map_records_to_header(
            header, records if key_column else []
        ):
            raw_id = (fields[key_column] or "").strip(" ")
            point_id = to_integer(raw_id) if raw_id.isdigit() else None
            rows.append(
                point_list
                | {"record_no": record_no, "id": point_id}
                | {a: fields.get(a) for a in _ATTRIBUTES}
            )
        point_list.update(
            rows=rows,
            key_column=key_column,
            n_records=len(records) if key_column else 0,
        )
    return point_lists


def points_ingest(data_dir):
    return [
        row for point_list in _parse_point_lists(data_dir) for row in point_list["rows"]
    ]


def points_ingest_report(data_dir):
    for point_list in _parse_point_lists(data_dir):
        rows = point_list["rows"]
        failure_reason = (
            "no_payload" if point_list["payload"] is None else "no_key_column"
        )
        yield point_list | {
            "outcome": "loaded" if point_list["key_column"] else failure_reason,
            "n_rows": len(rows),
            "n_rejected": point_list["n_records"] - len(rows),
            "n_no_id": len(rows) - len(_non_null_values(rows, "id")),
        }


def _sorted_lists_by_zone(data_dir):
    non_empty_lists = [
        point_list for point_list in _parse_point_lists(data_dir) if point_list["rows"]
    ]
    return group_rows(
        sorted(
            non_empty_lists, key=lambda x: (x["list_month"] or date.min, x["list_id"])
        ),
        "zone_id",
    ).values()


def points_monthly_changes(data_dir):
    for point_lists in _sorted_lists_by_zone(data_dir):
        old_points, previous_month = {}, None
        for month, point_list in {
            x["list_month"]: x for x in point_lists if x["list_month"]
        }.items():
            new_points = {
                row["id"]: row for row in point_list["rows"] if row["id"] is not None
            }
            for key, row in (old_points | new_points).items():
                if (
                    key not in old_points
                    or key not in new_points
                    or any(
                        old_points[key][a] != new_points[key][a] for a in _ATTRIBUTES
                    )
                ):
                    change = (
                        "added"
                        if key not in old_points
                        else "removed" if key not in new_points else "changed"
                    )
                    yield row | {
                        "list_month": month,
                        "previous_month": previous_month,
                        "change": change,
                    }
            old_points, previous_month = new_points, month


def realtime_end_to_end(data_dir):
    points_by_id = group_rows(
        (
            row
            for point_lists in _sorted_lists_by_zone(data_dir)
            for row in point_lists[-1]["rows"]
        ),
        "id",
    )
    points_by_id.pop(None, None)
    for reading in feed_ingest(data_dir):
        for point in points_by_id.get(reading["idelem"], [{}]):
            yield reading | {"desc_punto": point.get("descripcion")}


def history_district_daily(data_dir):
    points_by_id = group_rows(
        (row for row in points_ingest(data_dir) if row["list_month"]), "id"
    )
    enriched = []
    for row in stored(data_dir, "traffic_history"):
        ts = to_time(row["fecha"])
        if (
            ts
            and row["id"] is not None
            and row["intensidad"] is not None
            and 0 <= row["intensidad"] < math.inf
        ):
            candidates = [
                point
                for point in points_by_id[row["id"]]
                if point["list_month"] <= ts.date()
            ]
            point = max(
                candidates,
                key=lambda p: (p["list_month"], p["list_id"], p["record_no"]),
                default={},
            )
            enriched.append(row | {"dia": ts.date(), "distrito": point.get("distrito")})
    for rows in group_rows(enriched, "dia", "distrito").values():
        mean = fmean(_non_null_values(rows, "intensidad"))
        yield rows[0] | {
            "n_rows": len(rows),
            "n_points": len(group_rows(rows, "id")),
            "intensidad_media": mean,
        }


def _parse_archive(archive):
    report = {
        "outcome": "unreadable",
        "entry_name": None,
        "time_column": None,
        "rows": [],
        "n_rejected": 0,
    }
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["payload"] or b""))
        contents = [
            (member.filename, zip_file.read(member)) for member in zip_file.infolist()
        ]
    except zipfile.BadZipFile:
        return report
    name, content = next(
        (entry for entry in contents if entry[0][-4:].lower() == ".csv"), (None, b"")
    )
    header, *records = split_csv(content.decode("utf-8-sig"), ";") or [[]]
    time_column = next(
        (candidate for candidate in ("fecha_hora", "fecha") if candidate in header),
        None,
    )
    if not time_column:
        return report | {
            "outcome": "no_time_column" if name else "no_csv",
            "entry_name": name,
        }
    month = _parse_month(r"(?P<month>\d\d)-(?P<year>\d{4})", archive["file_name"])
    rows = [
        archive
        | {
            "record_no": record_no,
            "archive_month": month,
            "id": to_integer(fields.get("id")),
        }
        | {"fecha": fields[time_column], "ts": to_time(fields[time_column])}
        | {"periodo_integracion": to_integer(fields.get("periodo_integracion"), 32)}
        | {column: fields.get(column) for column in ("tipo_elem", "error")}
        | {
            column: to_double(fields.get(column))
            for column in ("intensidad", "ocupacion", "carga", "vmed")
        }
        for record_no, fields in _map_records_to_header(header, records)
    ]
    loaded_report = {
        "outcome": "loaded",
        "entry_name": name,
        "time_column": time_column,
    }
    return loaded_report | {"rows": rows, "n_rejected": len(records) - len(rows)}


@cache
def history_load_report(data_dir):
    reports = [
        archive | _parse_archive(archive)
        for archive in stored(data_dir, "history_archives")
    ]
    for report in reports:
        n_rows = len(report["rows"])
        timestamps = _non_null_values(report["rows"], "ts")
        report.update(n_rows=n_rows, n_no_time=n_rows - len(timestamps))
        report.update(
            ts_min=min(timestamps, default=None), ts_max=max(timestamps, default=None)
        )
    return reports


def _get_latest_loaded_archive(versions):
    empty_archive = {
        "archive_id": None,
        "rows": [],
        "n_rows": 0,
        "ts_min": None,
        "ts_max": None,
    }
    return max(
        (v for v in versions if v["outcome"] == "loaded"),
        key=lambda v: v["archive_id"],
        default=empty_archive,
    )


def history_month_load(data_dir):
    for versions in group_rows(
        history_load_report(data_dir), "zone_id", "file_name"
    ).values():
        yield from _get_latest_loaded_archive(versions)["rows"]


def history_backfill_resume(data_dir):
    for versions in group_rows(
        history_load_report(data_dir), "zone_id", "file_name"
    ).values():
        first_id = _get_latest_loaded_archive(
            [v for v in versions if v["fetched_at"] < datetime(2025, 2, 15)]
        )["archive_id"]
        final_id = _get_latest_loaded_archive(versions)["archive_id"]
        action = (
            "missing"
            if final_id is None
            else (
                "added"
                if first_id is None
                else "kept" if first_id == final_id else "replaced"
            )
        )
        ids = {"first_archive_id": first_id, "final_archive_id": final_id}
        yield versions[0] | _get_latest_loaded_archive(versions) | ids | {
            "action": action
        }


def clusters_by_distance(positions, radius):
    """Map each id in ``{id: (x, y)}`` to the set of ids in its cluster, using pairwise distance comparisons."""
    clusters = {key: {key} for key in positions}
    for a, b in combinations(positions, 2):
        if (
            clusters[a] is not clusters[b]
            and math.dist(positions[a], positions[b]) <= radius
        ):
            clusters[a] |= clusters[b]
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return clusters


def congestion_clusters(data_dir):
    required_columns = ("idelem", "fecha_hora", "st_x", "st_y", "nivel_servicio")
    valid_readings = [
        row | {"hora": row["fecha_hora"].replace(minute=0, second=0, microsecond=0)}
        for row in stored(data_dir, "traffic_readings")
        if all(row[column] is not None for column in required_columns)
        and 0 <= row["nivel_servicio"] <= 3
    ]
    for hour, readings in group_rows(valid_readings, "hora").items():
        points = group_rows(readings, "idelem")
        mean_levels = {
            key: fmean(_non_null_values(rows, "nivel_servicio"))
            for key, rows in points.items()
        }
        positions = {
            key: min((r["st_x"], r["st_y"]) for r in points[key])
            for key in points
            if mean_levels[key] >= 1.5
        }
        for key, cluster in clusters_by_distance(positions, 300).items():
            cluster_fields = {"cluster_id": min(cluster), "cluster_size": len(cluster)}
            yield cluster_fields | {
                "hora": hour,
                "idelem": key,
                "nivel_medio": mean_levels[key],
            }
