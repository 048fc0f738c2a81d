"""Render Markdown and JSON run reports, each from a single result row."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Row

from eventloom.operators.experiments import INSUFFICIENT_DATA, SHIP
from eventloom.vocabulary import VARIANTS


def _format_timestamp(value: datetime) -> str:
    return value.astimezone(UTC).isoformat()


def _format_value(value: Any, spec: str = "") -> str:
    if value is None:
        return "n/a"
    return (
        _format_timestamp(value) if isinstance(value, datetime) else format(value, spec)
    )


def _table(header: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    return "\n".join(
        f"| {' | '.join(cells)} |" for cells in (header, ["---"] * len(header), *rows)
    )


def _render_markdown(title: str, as_of: datetime, sections: dict[str, str]) -> str:
    parts = [f"## {heading}\n\n{body}" for heading, body in sections.items()]
    return (
        "\n\n".join([f"# {title}", f"As of {_format_timestamp(as_of)}.", *parts]) + "\n"
    )


def render_json_report(record: Any) -> str:
    """Serialize a dataclass to JSON with timestamps in UTC."""
    return json.dumps(asdict(record), indent=2, default=_format_timestamp)


def render_monitoring_report(summary: Row, as_of: datetime) -> str:
    """Render the `monitoring_summary` row as Markdown."""
    alert_lines = [
        f"- {message} ({alert_type}, {severity})"
        for alert_type, severity, message in summary.alerts
    ]
    freshness_row = [
        summary.status,
        _format_value(summary.max_event_ts),
        _format_value(summary.lag_hours, ".2f"),
        _format_value(summary.threshold_hours),
    ]
    score_rows = [
        [
            score.variant,
            _format_value(score.day),
            _format_value(score.users_started_checkout, ","),
            *[
                _format_value(score[name], ".4f")
                for name in ("rate", "mean_rate", "std_rate")
            ],
            _format_value(score.z_score, ".2f"),
        ]
        for score in summary.anomaly
    ]
    sections = {
        "Alerts": "\n".join(alert_lines) or "No alerts.",
        "Freshness": _table(
            ["Status", "Newest event", "Hours behind", "Hours allowed"], [freshness_row]
        ),
        "Conversion against its baseline": _table(
            ["Arm", "Day", "Starters", "Rate", "Baseline", "Deviation", "z-score"],
            score_rows,
        ),
    }
    return _render_markdown("Monitoring", as_of, sections)


def _format_decision_reasons(result: Row) -> str:
    if result.decision == INSUFFICIENT_DATA:
        return "An arm has no checkouts, so there is no interval."
    if result.decision == SHIP:
        return "The whole interval lies above zero and the guardrail is not breached."
    reasons = {
        "The interval does not lie above zero.": result.ci_low <= 0,
        "Order value fell by more than the guardrail allows.": result.guardrail_breached,
    }
    return " ".join(text for text, applies in reasons.items() if applies)


def render_decision_report(result: Row, as_of: datetime) -> str:
    """Render the `ship_decision` row as Markdown."""
    metric_formats = {"n": ",", "x": ",", "rate": ".4f", "orders": ",", "aov": ".2f"}
    variant_rows = [
        [
            variant,
            *[
                _format_value(result[f"{variant}_{name}"], spec)
                for name, spec in metric_formats.items()
            ],
        ]
        for variant in VARIANTS
    ]
    effect_row = [
        _format_value(result.uplift, "+.4f"),
        _format_value(result.rel_uplift, "+.2%"),
        _format_value(result.ci_low, "+.4f"),
        _format_value(result.ci_high, "+.4f"),
    ]
    guardrail_row = [
        _format_value(result.aov_change, "+.2%"),
        "yes" if result.guardrail_breached else "no",
    ]
    sections = {
        "Verdict": f"**{result.decision}**. {_format_decision_reasons(result)}",
        "Arms": _table(
            ["Arm", "Starters", "Converted", "Rate", "Orders", "Order value"],
            variant_rows,
        ),
        "Effect on 24-hour conversion": _table(
            ["Uplift", "Relative", "Interval from", "Interval to"], [effect_row]
        ),
        "Guardrail": _table(["Change in order value", "Breached"], [guardrail_row]),
    }
    return _render_markdown("Experiment decision", as_of, sections)
