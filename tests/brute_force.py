"""Brute-force Python reference implementations of the queries that cannot be expressed in SQL."""

import json
import re
from collections import Counter, defaultdict
from datetime import date
from html.parser import HTMLParser
from itertools import groupby, pairwise

import numpy as np

from clickloom.sql import with_shared_subqueries
from tests.comparing import run_statement, to_sorted_tuples

NOT_JSON = object()


def _run_query(sf_dir: str, statement: str) -> list[tuple]:
    return to_sorted_tuples(run_statement(with_shared_subqueries(statement), sf_dir))


def _page_views(sf_dir: str) -> list[tuple]:
    return _run_query(
        sf_dir,
        "-- uses: flat\nSELECT referrer_path, page_path, page_type FROM flat WHERE event_name = 'page_view'",
    )


def parse_json(text: str | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return NOT_JSON


class _JsonLdParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.texts, self.is_inside = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        types = [value for name, value in attrs if name == "type"]
        self.is_inside = (
            tag == "script"
            and bool(types)
            and (types[0] or "").lower() == "application/ld+json"
        )
        self.texts += [""] * self.is_inside

    def handle_endtag(self, tag):
        self.is_inside = False

    def handle_data(self, data):
        if self.is_inside:
            self.texts[-1] += data


def invalid_block_numbers(html: str | None) -> list[int]:
    blocks = [
        re.sub(r"^[\s\ufeff]+|[\s\ufeff]+$", "", text)
        for text in _JsonLdParser(html or "").texts
    ]
    return [
        block_number
        for block_number, text in enumerate(blocks, 1)
        if text and parse_json(text) is NOT_JSON
    ]


def jsonld_errors(sf_dir: str) -> list[tuple]:
    snapshots = _run_query(sf_dir, "SELECT snapshot_id, url, html FROM page_snapshots")
    return [
        (snapshot_id, url, block_number, "jsonld")
        for snapshot_id, url, html in snapshots
        for block_number in invalid_block_numbers(html)
    ]


def jsonld_breakage_periods(sf_dir: str) -> list[tuple]:
    invalid_counts_by_path = defaultdict(Counter)
    for url, ts, html in _run_query(
        sf_dir, "SELECT url, captured_at, html FROM page_snapshots WHERE html <> ''"
    ):
        invalid_counts_by_path[url.split("?")[0]][ts] += bool(
            invalid_block_numbers(html)
        )
    periods = []
    for path, invalid_counts in invalid_counts_by_path.items():
        runs = [
            list(run)
            for _, run in groupby(
                sorted(invalid_counts), key=lambda ts: invalid_counts[ts] > 0
            )
        ]
        for run, next_run in pairwise([*runs, [None]]):
            if invalid_counts[run[0]]:
                periods.append(
                    (
                        path,
                        run[0],
                        run[-1],
                        next_run[0],
                        sum(invalid_counts[ts] for ts in run),
                    )
                )
    return periods


def _resource_names(sf_dir: str) -> list[tuple]:
    rows = []
    for message_id, published_at, body in _run_query(
        sf_dir, "SELECT DISTINCT * FROM log_messages"
    ):
        match parse_json(body):
            case {"protoPayload": {"resourceName": str(name)}}:
                rows.append((message_id, published_at, name))
            case other:
                rows.append(
                    (
                        message_id,
                        published_at,
                        "unknown" if isinstance(other, dict) else None,
                    )
                )
    return rows


def resource_notifications(sf_dir: str) -> list[tuple]:
    return [
        (
            message_id,
            name is None,
            name,
            (
                None
                if name is None
                else f"https://hooks.example/notify?id=site1&rn={name}"
            ),
        )
        for message_id, _, name in _resource_names(sf_dir)
    ]


def notified_shard_reload(sf_dir: str) -> list[tuple]:
    timestamps_by_shard = defaultdict(list)
    for _, published_at, name in _resource_names(sf_dir):
        if shard_match := re.search(r"/tables/events_([0-9]{8})\Z", name or ""):
            timestamps_by_shard[shard_match[1]].append(published_at)
    event_counts = Counter(
        _run_query(
            sf_dir, "SELECT table_suffix, event_name = 'exception' FROM export_events"
        )
    )
    return [
        (
            shard,
            len(timestamps),
            max(timestamps),
            event_counts[shard, True] + event_counts[shard, False],
            event_counts[shard, True],
        )
        for shard, timestamps in timestamps_by_shard.items()
    ]


def _parse_int64(value) -> int | None:
    is_int_string = isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
    return (
        int(value)
        if (type(value) is int or is_int_string) and -(2**63) <= int(value) < 2**63
        else None
    )


def _is_valid_date(text) -> bool:
    try:
        return bool(re.fullmatch("[0-9]{8}", text) and date.fromisoformat(text))
    except (ValueError, TypeError):
        return False


def _expected_ingest_result(text: str) -> tuple:
    record = parse_json(text)
    if not isinstance(record, dict):
        return "malformed", *[None] * 5
    event_timestamp = _parse_int64(record.get("event_timestamp"))
    is_valid = (
        isinstance(record.get("event_name"), str)
        and record["event_name"]
        and _is_valid_date(record.get("event_date"))
        and event_timestamp is not None
        and 0 <= event_timestamp < 253402300800 * 10**6
        and all(
            isinstance(record.get(field), list | None)
            for field in ("event_params", "user_properties")
        )
        and all(
            isinstance(record.get(field), dict | None)
            for field in ("device", "geo", "traffic_source", "ecommerce", "user_ltv")
        )
    )
    if not is_valid:
        return "invalid", *[None] * 5
    params = record.get("event_params") or []
    values = [
        param.get("value") or {}
        for param in params
        if isinstance(param, dict) and param.get("key") == "ga_session_id"
    ]
    session_id = _parse_int64(values[0].get("int_value")) if values else None
    return (
        "ok",
        record["event_name"],
        event_timestamp,
        record.get("user_pseudo_id"),
        session_id,
        len(params),
    )


def export_json_ingest(sf_dir: str) -> list[tuple]:
    rows = []
    for line_id, file_name, text in _run_query(sf_dir, "FROM export_lines"):
        shard, separator, _ = file_name.partition("events_")[2].rpartition("-")
        rows.append(
            (line_id, shard if separator else None, *_expected_ingest_result(text))
        )
    return rows


def pagerank(weights: dict[tuple, int]) -> list[tuple]:
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=int)
    for (source, target), weight in weights.items():
        adjacency[node_index[source], node_index[target]] = weight
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(
        zip(
            nodes,
            scores.tolist(),
            adjacency.sum(axis=0).tolist(),
            adjacency.sum(axis=1).tolist(),
        )
    )


def page_importance(sf_dir: str) -> list[tuple]:
    return pagerank(
        Counter(
            (source, page)
            for source, page, _ in _page_views(sf_dir)
            if source and page and source != page
        )
    )


def page_click_depth(sf_dir: str) -> list[tuple]:
    views = [view for view in _page_views(sf_dir) if view[1]]
    frontier = {page: (0, None) for _, page, page_type in views if page_type == "home"}
    visited = {}
    while frontier:
        visited |= frontier
        candidates = sorted(
            (page, source)
            for source, page, _ in views
            if source in frontier and page not in visited
        )
        frontier = {
            page: (visited[source][0] + 1, source)
            for page, source in reversed(candidates)
        }
    return [
        (page, *visited.get(page, (None, None)), count)
        for page, count in Counter(view[1] for view in views).items()
    ]


def levenshtein(first: str, second: str, max_distance: int) -> int:
    """Return the edit distance if it is at most `max_distance`, otherwise some value above `max_distance`."""
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    if not first or not second or max_distance == 0:
        return max(len(first), len(second))
    return 1 + min(
        levenshtein(first[i:], second[j:], max_distance - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def redirect_suggestions(sf_dir: str) -> list[tuple]:
    views = [
        (page, page_type)
        for _, page, page_type in _page_views(sf_dir)
        if page and page_type is not None
    ]
    not_found_counts = Counter(page for page, page_type in views if page_type == "404")
    live_counts = Counter(page for page, page_type in views if page_type != "404")
    rows = []
    for path, count in not_found_counts.items():
        candidates = [
            (levenshtein(path, page, 2), -live_counts[page], page)
            for page in live_counts
            if live_counts[page] > not_found_counts[page] and page != path
        ]
        distance, _, target = min(candidates, default=(3, 0, None))
        rows.append(
            (path, count, target, distance, live_counts[target])
            if distance <= 2
            else (path, count, None, None, None)
        )
    return rows


def removal_effects(transitions: dict[tuple, int], start, conversion) -> dict:
    """Compute each state's removal effect by solving the Markov chain with and without that state."""
    out_counts = Counter()
    for (source, _), count in transitions.items():
        out_counts[source] += count

    def compute_conversion_probability(removed_state) -> float:
        states = [state for state in out_counts if state != removed_state]
        transition_matrix = np.array(
            [
                [
                    transitions.get((source, target), 0) / out_counts[source]
                    for target in [*states, conversion]
                ]
                for source in states
            ]
        )
        return float(
            np.linalg.solve(
                np.eye(len(states)) - transition_matrix[:, :-1],
                transition_matrix[:, -1],
            )[states.index(start)]
        )

    baseline = compute_conversion_probability(None)
    return {
        state: 1 - compute_conversion_probability(state) / baseline if baseline else 0.0
        for state in out_counts
        if state != start
    }


def channel_removal_effects(sf_dir: str) -> list[tuple]:
    statement = "-- uses: sessions\nSELECT user_pseudo_id, started, ga_session_id, medium, purchases FROM sessions"
    start, conversion, no_conversion = range(3)
    transitions = Counter()
    for _, sessions in groupby(
        sorted(_run_query(sf_dir, statement)), key=lambda session: session[0]
    ):
        journey = [start]
        for *_, medium, purchases in sessions:
            journey.append(medium)
            if purchases:
                transitions.update(pairwise([*journey, conversion]))
                journey = [start]
        if journey != [start]:
            transitions.update(pairwise([*journey, no_conversion]))
    effects = removal_effects(transitions, start, conversion)
    conversion_count = sum(
        count for (_, state), count in transitions.items() if state == conversion
    )
    return [
        (medium, effect, conversion_count * effect / (sum(effects.values()) or 1))
        for medium, effect in effects.items()
    ]
