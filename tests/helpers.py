import math

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='Asia/Kolkata'")
    for t in ["bronze_events", "upi_messages", "card_history", "dim_bank", "dim_merchant"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)
