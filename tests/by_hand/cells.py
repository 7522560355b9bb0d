import re
import unicodedata
from datetime import date


def text(cell):
    return (cell or "").strip() or None


def parse_number(cell):
    value = text(cell) or ""
    return float(value) if re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]+)?", value) else None


def goals(cell):
    return int(parse_number(re.sub(r" \([0-9]+\)$", "", text(cell) or "")) or 0)


def parse_date(cell):
    value = text(cell) or ""
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    except ValueError:
        return None


def normalize_name(name):
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).lower()


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def deduplicate_by_key(items, key):
    """Return the first item for each key, preserving input order."""
    first_by_key = {}
    for item in items:
        first_by_key.setdefault(key(item), item)
    return list(first_by_key.values())
