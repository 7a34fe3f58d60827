"""Every job with expected-result SQL, as (name, run function, SQL) for the comparison tests."""

from tabflow.plans import feeds, housing, profiles, quotes, retail, sales, warehouse
from tabflow.streaming import runs

BATCH_MODULES = [sales, retail, warehouse, quotes, profiles, housing, feeds]


def with_sql(modules):
    found = []
    for mod in modules:
        for attr in sorted(dir(mod)):
            if not attr.startswith("run_") or attr in ("run_dir", "run_stream", "run_available"):
                continue
            name = attr[len("run_"):]
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None:
                found.append((name, getattr(mod, attr), sql))
    return found


BATCH_JOBS = with_sql(BATCH_MODULES)
STREAM_JOBS = with_sql([runs])
