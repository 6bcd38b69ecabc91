"""Plain-Python statements of the request rules, for checking the Spark jobs."""
import json, duckdb
def load(d, t):
    c = duckdb.connect()
    cur = c.execute(f"select * from '{d}/{t}.parquet'")
    cols = [x[0] for x in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]
def reason(body):
    if body is None or body == "":
        return "not_json", None
    dup = [False]
    def hook(pairs):
        keys = [k for k, _ in pairs]
        return dict(pairs), len(set(keys)) != len(keys)
    try:
        top = json.loads(body, object_pairs_hook=lambda p: ("__obj__", p))
    except Exception:
        return "not_json", None
    if not (isinstance(top, tuple) and top[0] == "__obj__"):
        return "not_object", None
    pairs = top[1]
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        return "duplicate_key", None
    d = dict(pairs)
    if any(k not in d for k in ("provider", "model", "prompt")):
        return "missing_field", None
    if any(not isinstance(d[k], str) for k in ("provider", "model", "prompt")):
        return "not_string", None
    return None, (d["provider"], d["model"], d["prompt"])
