import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def rows_of(df):
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("order_items", "order_headers", "order_feed", "order_returns", "products"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted(repr(tuple(norm(x) for x in r)) for r in con.execute(sql).fetchall())
