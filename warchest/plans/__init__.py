"""Domain plans: inventory merge, audit, transfer plans, outcome-log roll-ups, record views.

Some plans ship a ``<job name>.sql`` file beside their code: a plain SQL
statement of what the job returns over the landed tables (registered as views
under their own names, default parameters), used to check the job with a
second engine.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Job name -> SQL text of every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
