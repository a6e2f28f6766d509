"""Access to the DuckDB reference SQL kept beside the queries' code.

A reference query may embed another as ``__NAME__`` (upper-case query name);
:func:`reference_sql` expands such placeholders recursively, so each file
states one step and the expanded text runs on its own.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"__([A-Z][A-Z0-9_]*)__")


def read_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package`` (for example ``gridcast.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str, package: str = "gridcast.plans") -> str:
    """Self-contained DuckDB SQL of query ``name`` with embedded queries expanded."""
    text = read_sql(package, name)
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))

    def expand(match: re.Match) -> str:
        return reference_sql(match.group(1).lower(), package)

    return _PLACEHOLDER.sub(expand, text).strip().rstrip(";")


def available(package: str = "gridcast.plans") -> list[str]:
    """Names of the reference queries shipped in ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
