"""Reference implementations of the dashboard and SQL view queries. Each public function is named after its query."""

import math
from datetime import date, timedelta
from statistics import fmean

from tests.brute_force.parsing import to_time
from tests.brute_force.traffic import feed_ingest, points_ingest
from tests.support import group_rows, stored

_MEASURES = ["intensidad", "ocupacion", "nivel_servicio"]
_OTHER_COLUMNS = "row_no instante subarea idelem descripcion distrito barrio lon lat radius popup".split()
_NULL_ROW = dict.fromkeys(_OTHER_COLUMNS + _MEASURES)
_RANKINGS = {
    "top_point_instants": (10, ["idelem", "instante"]),
    "top_points_last_hour": (15, ["idelem"]),
}


def _get_current_points(data_dir):
    for rows in group_rows(points_ingest(data_dir), "zone_id").values():
        _, list_id = max(
            (row["list_month"] or date.min, row["list_id"]) for row in rows
        )
        yield from (row for row in rows if row["list_id"] == list_id)


def _left_join_points(readings, points):
    points_by_id = group_rows(
        (point for point in points if point["id"] is not None), "id"
    )
    return [
        row | {"point": point}
        for row in readings
        for point in points_by_id.get(row["idelem"], [_NULL_ROW])
    ]


def _mean(rows, column):
    values = [row[column] for row in rows if row[column] is not None]
    return fmean(values) if values else None


def _minute(row):
    return row["fecha_hora"] and row["fecha_hora"].replace(second=0, microsecond=0)


def _rank_top_n(rows, limit, sort_column, *tiebreakers):
    rows = sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in tiebreakers]
    )
    rows.sort(
        key=lambda row: (row[sort_column] is not None, row[sort_column]), reverse=True
    )
    return [
        {name: row[name] for name in (sort_column, *tiebreakers)} | {"row_no": n}
        for n, row in enumerate(rows[:limit], 1)
    ]


def _build_marker(row):
    def format_value(value):
        return "NA" if value is None else str(value + 0).removesuffix(".0")

    texts = [
        format_value(row["idelem"]),
        str(row["instante"])[:19],
        format_value(row["intensidad"]),
        format_value(row["ocupacion"]),
    ]
    lines = zip(
        ("idelem", "hora", "intensidad", "ocupación", "punto"),
        [*texts, row["descripcion"]],
    )
    radius = (
        None
        if row["intensidad"] is None
        else max(3.0, min(10.0, row["intensidad"] / 100))
    )
    return row | {
        "radius": radius,
        "popup": "<br>".join(f"<b>{label}:</b> {text}" for label, text in lines),
    }


def _build_panels(rows, now, is_live):
    def filter_recent(minutes):
        recent = (
            row
            for row in rows
            if row["fecha_hora"]
            and row["fecha_hora"] >= now - timedelta(minutes=minutes)
        )
        return [row | {"instante": row["fecha_hora"]} for row in recent]

    def average_by(readings, keys, measures):
        groups = group_rows(readings, *keys).values()
        return [
            {key: group[0][key] for key in keys}
            | {name: _mean(group, name) for name in measures}
            for group in groups
        ]

    by_minute = [row | {"instante": _minute(row)} for row in filter_recent(120)]
    yield "latest_readings", _rank_top_n(
        filter_recent(30), 50, "instante", "idelem", *_MEASURES
    )
    yield "recent_subarea_summary", average_by(
        by_minute, ["instante", "subarea"], _MEASURES[:2]
    )
    yield "minute_intensity_series", average_by(by_minute, ["instante"], _MEASURES[:1])
    for panel, (limit, keys) in _RANKINGS.items():
        yield panel, _rank_top_n(
            average_by(filter_recent(60), keys, _MEASURES[:1]),
            limit,
            "intensidad",
            *keys,
        )
    if is_live:
        geolocated = [
            r | {"lon": r["st_x"], "lat": r["st_y"]}
            for r in filter_recent(30)
            if None not in (r["st_x"], r["st_y"])
        ]
        latest = _rank_top_n(
            geolocated,
            1000,
            "instante",
            "idelem",
            *_MEASURES[:2],
            "lon",
            "lat",
            "descripcion",
        )
        yield "map_markers", map(_build_marker, latest)
        point_columns = ["descripcion", "distrito", "barrio"]
        enriched = [
            row | {name: row["point"][name] for name in point_columns}
            for row in filter_recent(90)
        ]
        yield "latest_enriched_readings", _rank_top_n(
            enriched, 100, "instante", "idelem", *_MEASURES, *point_columns
        )


def dashboard_refresh(data_dir):
    history = [
        _NULL_ROW
        | {name: row[name] for name in _MEASURES[:2] if not math.isnan(row[name] or 0)}
        | {"fecha_hora": to_time(row["fecha"]), "idelem": row["id"]}
        for row in stored(data_dir, "traffic_history")
    ]
    live = _left_join_points(feed_ingest(data_dir), _get_current_points(data_dir))
    sources = {
        "history": (
            history,
            max(row["fecha_hora"] for row in history if row["fecha_hora"]),
            False,
        ),
        "enriched": (
            live,
            max(row["fetched_at"] for row in stored(data_dir, "feed_snapshots")),
            True,
        ),
    }
    for name, source in sources.items():
        for panel, rows in _build_panels(*source):
            yield from (
                _NULL_ROW | row | {"source_name": name, "panel": panel} for row in rows
            )


def shared_views_reload(data_dir):
    readings = stored(data_dir, "traffic_readings")
    points = stored(data_dir, "measure_points")
    new_readings = feed_ingest(data_dir) or readings
    new_points = list(_get_current_points(data_dir)) or points
    loads = [(readings, points), (new_readings, points), (new_readings, new_points)]
    for stage, tables in zip(("published", "new_readings", "new_points"), loads):
        rows = [row | {"minuto": _minute(row)} for row in _left_join_points(*tables)]
        rows_by_hour = group_rows(
            (
                row | {"hora": row["minuto"] and row["minuto"].replace(minute=0)}
                for row in rows
            ),
            "hora",
        )
        for hour, group in rows_by_hour.items():
            yield {
                "stage": stage,
                "hora": hour,
                "n_enriched": len(group),
                "n_with_district": sum(
                    row["point"]["distrito"] is not None for row in group
                ),
                "intensidad_media": _mean(group, "intensidad"),
                "n_summary": len(
                    group_rows(group, "minuto", "subarea", "nivel_servicio")
                ),
            }
