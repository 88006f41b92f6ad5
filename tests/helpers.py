import datetime as dt
import math

import duckdb


def norm(v, places=6):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, places)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(folder, sql, places=6):
    con = duckdb.connect()
    for t in ("tickers", "earnings", "price_bars", "statement_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def close_rows(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float) and not (math.isinf(x) or math.isinf(y)):
                if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                    return False
            elif x != y:
                return False
    return True
