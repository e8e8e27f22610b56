"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import json
from html.parser import HTMLParser
from itertools import count
from urllib.parse import urljoin


def documents(calls: list[dict]):
    """Yield each successful API call with its parsed JSON body, skipping bodies that fail to parse."""
    for call in calls:
        try:
            if call["status"] == 200:
                yield call, json.loads(call["body"])
        except (TypeError, ValueError):
            continue


def records(body) -> list[dict]:
    """Extract the records from a parsed response body."""
    items = body if isinstance(body, list) else [body]
    if isinstance(body, dict):
        page = body.get("SearchResult")
        candidates = [
            page.get("resources") if isinstance(page, dict) else None,
            body.get("response"),
        ]
        if len(body) == 1 and all(isinstance(value, dict) for value in body.values()):
            candidates.append(list(body.values()))
        items = next(
            (candidate for candidate in candidates if isinstance(candidate, list)),
            items,
        )
    return [
        {key: value for key, value in item.items() if key != "link"}
        for item in items
        if isinstance(item, dict)
    ]


def get_listed_entries(calls: list[dict], resource: str) -> list[dict]:
    """Return the entries from a resource's paginated list responses."""
    pages = [
        body
        for call, body in documents(calls)
        if call["resource"] == resource and "SearchResult" in body
    ]
    return [entry for body in pages for entry in body["SearchResult"]["resources"]]


def parse_asset_fields(lines: list[dict]) -> list[list[str]]:
    """Parse CSV lines in `line_id` order, skipping comments, headers and rows with the wrong field count."""
    csv_lines = [
        row["line"]
        for row in sorted(lines, key=lambda row: row["line_id"])
        if not row["line"].startswith("#")
    ]
    parsed_rows = [
        [field.strip() for field in next(csv.reader([line], skipinitialspace=True))]
        for line in csv_lines
    ]
    return [
        fields
        for fields in parsed_rows
        if len(fields) == 24 and fields[0] != "Inventory-Id"
    ]


def usernames(people: list[tuple[str, str]], taken) -> list[str]:
    """Assign each person, in order, the first available username, adding a numeric suffix on collision."""
    taken, assigned = set(taken), []
    for first_name, last_name in people:
        base = (first_name[:1] + last_name[:8]).lower()
        candidates = (base + (str(suffix) if suffix > 1 else "") for suffix in count(1))
        assigned.append(next(name for name in candidates if name not in taken))
        taken.add(assigned[-1])
    return assigned


def follow(links: dict, start) -> tuple:
    """Return the terminal node reached from `start` and the hop count, or `(None, None)` if there is a cycle."""
    visited, node = set(), start
    while node in links:
        if node in visited:
            return None, None
        visited.add(node)
        node = links[node]
    return node, len(visited)


def connected_components(edges: list[tuple]) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return {frozenset(component) for component in components}


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tags, self.inside = [], None

    def handle_starttag(self, tag, attrs):
        if "href" in dict(attrs):
            self.tags.append(({name: value or "" for name, value in attrs}, []))
            self.inside = self.tags[-1][1] if tag == "a" else self.inside

    def handle_endtag(self, tag):
        self.inside = None if tag == "a" else self.inside

    def handle_data(self, data):
        if self.inside is not None:
            self.inside.append(data)


def extract_link_tags(html: str, require_target: bool) -> list[tuple[dict, str]]:
    """Return the attributes and text of each link on a page. Assumes that anchor tags are properly nested."""
    parser = _AnchorParser()
    parser.feed(html)
    return [
        (attributes, "".join(text_parts).strip())
        for attributes, text_parts in parser.tags
        if attributes.get("target") != "_self"
        and ("target" in attributes or not require_target)
    ]


def links(url: str, html: str, require_target: bool) -> dict[str, tuple[str, str]]:
    """Map each link's absolute URL to its text and target."""
    tags = extract_link_tags(html, require_target)
    return {
        urljoin(url, attributes["href"]): (text, attributes.get("target", ""))
        for attributes, text in tags
    }


def compute_field_changes(calls: list[dict]) -> list[tuple]:
    """Replay the responses in order and return every field that differs from its record's previous version."""
    wrapper_keys = {"networkdevice": "NetworkDevice", "internaluser": "InternalUser"}
    snapshots = {}
    changes = []
    for call, body in documents(sorted(calls, key=lambda call: call["response_id"])):
        resource = call["resource"]
        key_field = "serial" if resource == "devices" else "id"
        items = (
            body
            if isinstance(body, list)
            else [body.get(wrapper_keys.get(resource)) or {}]
        )
        latest_by_key = {
            record[key_field]: record
            for record in items
            if isinstance(record.get(key_field), str)
        }
        for key, record in latest_by_key.items():
            new = {
                field: _to_text(value)
                for field, value in record.items()
                if field != "link"
            }
            old, snapshots[resource, key] = snapshots.get((resource, key), new), new
            changes += [
                (
                    resource,
                    key,
                    call["response_id"],
                    field,
                    call["fetched_at"],
                    old.get(field),
                    new.get(field),
                )
                for field in old | new
                if old.get(field) != new.get(field)
            ]
    return changes


def _to_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
