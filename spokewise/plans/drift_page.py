"""Self-contained HTML report of each monitored column's reference and actual distributions."""

import logging
from html import escape

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from spokewise.plans.drift import NUMERIC_KIND, Comparison, Status
from spokewise.sources import files

log = logging.getLogger(__name__)

# Maximum categories shown per column. The largest are kept and the rest are summed into one row.
MAX_LINES = 40

_HEADLINES = {
    Status.STEADY: "No alert",
    Status.ALERT: "&#9888; Drift alert",
    Status.NOT_EVALUABLE: "Too few trips for a verdict",
}

_STYLE = """
:root { color-scheme: light dark; --ref: #2a78d6; --act: #eb6834;
  --surface: #fcfcfb; --ink: #0b0b0b; --soft: #52514e; }
@media (prefers-color-scheme: dark) { :root { --ref: #3987e5; --act: #d95926;
  --surface: #1a1a19; --ink: #ffffff; --soft: #c3c2b7; } }
body { font: 14px/1.4 system-ui, sans-serif; max-width: 52rem; margin: 2rem auto; padding: 0 1rem;
  background: var(--surface); color: var(--ink); }
h2 { margin: 2rem 0 0; font-size: 1.1rem; }
p, thead { color: var(--soft); }
table { width: 100%; border-collapse: collapse; table-layout: fixed; }
th, td { padding: 3px 8px; text-align: right; font-weight: normal; overflow-wrap: anywhere;
  font-variant-numeric: tabular-nums; }
tbody tr:hover { background: #89878122; }
.bars { width: 50%; }
.bars div { height: 8px; margin: 2px 0; border-radius: 0 4px 4px 0; }
i { display: inline-block; width: 10px; height: 10px; margin-right: 6px; border-radius: 2px; }
.ref { background: var(--ref); } .act { background: var(--act); }
"""


def _render_row(
    label: str, counts: tuple[int, int], sample_sizes: tuple[int, int], max_share: float
) -> str:
    shares = [
        count / size if size else 0.0 for count, size in zip(counts, sample_sizes)
    ]
    bars = "".join(
        f'<div class="{sample}" style="width:{share / max_share:.1%}"></div>'
        for sample, share in zip(("ref", "act"), shares)
    )
    return (
        f'<tr title="{counts[0]:,} reference and {counts[1]:,} actual trips">'
        f'<th scope="row">{escape(label)}</th><td class="bars">{bars}</td>'
        f"<td>{shares[0]:.1%}</td><td>{shares[1]:.1%}</td></tr>"
    )


def _render_section(result: Row, bins: list[Row]) -> str:
    sample_sizes = (result.n_referencia, result.n_actual)
    bins = sorted(
        bins, key=lambda row: (row.position is None, row.position, -row.n_referencia)
    )
    table_rows = [(str(row.bin), (row.n_referencia, row.n_actual)) for row in bins]
    other_counts = tuple(
        size - sum(counts[i] for _, counts in table_rows)
        for i, size in enumerate(sample_sizes)
    )
    if any(other_counts):
        table_rows.append(("all others", other_counts))
    shares = [
        count / size
        for _, counts in table_rows
        for count, size in zip(counts, sample_sizes)
        if size
    ]

    metric = "PSI" if result.tipo == NUMERIC_KIND else "Cram&eacute;r's V"
    effect = "undefined" if result.effect is None else f"{result.effect:.4f}"
    status_label = "<strong>&#9888; drifted</strong>" if result.drift else "steady"
    return (
        f"<h2>{escape(result.column_name)}</h2>"
        f"<p>{status_label}: {metric} {effect}, threshold {result.threshold:.2f}</p>"
        '<table><thead><tr><th></th><th class="bars"></th><th><i class="ref"></i>Reference</th>'
        '<th><i class="act"></i>Actual</th></tr></thead><tbody>\n'
        + "\n".join(
            _render_row(label, counts, sample_sizes, max(shares))
            for label, counts in table_rows
        )
        + "\n</tbody></table>\n"
    )


def render_page(verdict: DataFrame, distributions: DataFrame) -> str:
    results = sorted(verdict.collect(), key=lambda row: row.place)
    max_share = F.greatest("share_referencia", "share_actual")
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(max_share.desc(), "bin")
    )
    bins = (
        distributions.withColumn("place", rank)
        .where(F.col("place") <= MAX_LINES)
        .collect()
    )
    sections = [
        _render_section(r, [b for b in bins if b.column_name == r.column_name])
        for r in results
    ]
    first_row = results[0]
    return (
        '<!doctype html>\n<html lang="en"><head><meta charset="utf-8"><title>Trip drift</title>'
        f"<style>{_STYLE}</style></head><body><h1>{_HEADLINES[Status(first_row.status)]}</h1>"
        f"<p>{sum(result.drift for result in results)} of {len(results)} columns drifted between"
        f" {first_row.n_referencia:,} reference and {first_row.n_actual:,} actual trips. Bars show each"
        " side's share of trips; numeric columns are cut at quantiles of the reference.</p>\n"
        f"{''.join(sections)}</body></html>\n"
    )


def write_page(verdict: DataFrame, comparison: Comparison, path: str) -> bool:
    """Write the HTML report and return True on success. Best effort: errors never fail a check."""
    try:
        page = render_page(verdict, comparison.distributions())
        files.write_text(verdict.sparkSession, path, page)
    except Exception:
        log.exception("could not write the drift page %s", path)
        return False
    return True
