"""Plain-Python replays of command and change logs, one command at a time, giving the expected answers."""

import json
import re

import pandas as pd
import regex

FIELDS = ["title", "category", "price", "images"]
CJK = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}"
TOKEN = regex.compile(rf"[{CJK}]|[[\p{{L}}\p{{N}}]--[{CJK}]]+", regex.V1)


def read(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


def documents(base):
    docs = {}
    ch = read(base, "doc_changes").sort_values("change_seq")
    for seq, doc_id, op, body in zip(ch["change_seq"], ch["doc_id"], ch["op"], ch["body"]):
        op = op.lower()
        if op in ("index", "update"):
            try:
                b = json.loads(body) if body is not None else None
            except ValueError:
                b = None
            if not isinstance(b, dict):
                continue
            if op == "index":
                docs[doc_id] = {"fields": {f: b[f] for f in FIELDS if f in b}, "last_seq": int(seq)}
            elif doc_id in docs:
                for f in FIELDS:
                    if f in b:
                        docs[doc_id]["fields"][f] = b[f]
                docs[doc_id]["last_seq"] = int(seq)
        elif op == "delete":
            docs.pop(doc_id, None)
    out = {}
    for doc_id, d in docs.items():
        f = d["fields"]
        price = f.get("price")
        out[doc_id] = {"title": f.get("title"), "category": f.get("category"),
                       "price": None if price is None else float(price), "images": f.get("images"),
                       "last_seq": d["last_seq"]}
    return out


def tokens(text):
    return TOKEN.findall((text or "").lower())


def within_one_edit(token, term):
    if token == term:
        return True
    a, b = token, term
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        if len(diff) == 1:
            return True
        return len(diff) == 2 and diff[1] == diff[0] + 1 and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]]
    if abs(len(a) - len(b)) != 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


NEEDS = {
    "SET": ["value"], "SETNX": ["value"], "EXPIRE": ["arg1"], "HSET": ["field", "value"],
    "HINCRBY": ["field", "arg1"], "HDEL": ["field"], "LPUSH": ["value"], "RPUSH": ["value"],
    "LREM": ["value", "arg1"], "LTRIM": ["arg1", "arg2"], "SADD": ["field"], "SREM": ["field"],
    "SMOVE": ["field", "value"], "ZADD": ["field", "score"], "ZINCRBY": ["field", "score"], "ZREM": ["field"],
}


def kv(base):
    cmds = read(base, "kv_commands").sort_values("seq")
    strings, hashes, lists, sets, zsets = {}, {}, {}, {}, {}
    for r in cmds.itertuples(index=False):
        c, k, t = r.cmd, r.key, r.issued_at
        if any(pd.isna(getattr(r, a)) for a in NEEDS.get(c, [])):
            continue
        if c in ("SET", "SETNX", "DEL", "EXPIRE", "PERSIST"):
            cur = strings.get(k)
            live = cur is not None and (cur[1] is None or cur[1] > t)
            if c == "SET":
                strings[k] = (r.value, t + pd.Timedelta(seconds=int(r.arg1)) if pd.notna(r.arg1) else None)
            elif c == "SETNX" and not live:
                strings[k] = (r.value, None)
            elif c == "DEL" or (c in ("EXPIRE", "PERSIST") and not live):
                if c == "DEL" or not live:
                    strings.pop(k, None)
            elif c == "EXPIRE" and pd.notna(r.arg1):
                if int(r.arg1) <= 0:
                    strings.pop(k, None)
                else:
                    strings[k] = (cur[0], t + pd.Timedelta(seconds=int(r.arg1)))
            elif c == "PERSIST":
                strings[k] = (cur[0], None)
        elif c == "HSET":
            hashes.setdefault(k, {})[r.field] = r.value
        elif c == "HINCRBY":
            h = hashes.setdefault(k, {})
            cur = h.get(r.field)
            if cur is None:
                h[r.field] = str(int(r.arg1))
            elif re.fullmatch(r"-?[0-9]+", cur):
                h[r.field] = str(int(cur) + int(r.arg1))
        elif c == "HDEL":
            hashes.get(k, {}).pop(r.field, None)
        elif c in ("LPUSH", "RPUSH"):
            lst = lists.setdefault(k, [])
            if c == "LPUSH":
                lst.insert(0, r.value)
            else:
                lst.append(r.value)
        elif c == "LREM":
            lst = lists.get(k, [])
            n = int(r.arg1)
            idx = [i for i, x in enumerate(lst) if x == r.value]
            if n > 0:
                idx = idx[:n]
            elif n < 0:
                idx = idx[n:]
            drop = set(idx)
            lists[k] = [x for i, x in enumerate(lst) if i not in drop]
        elif c == "LTRIM":
            lst = lists.get(k, [])
            size = len(lst)
            s, e = int(r.arg1), int(r.arg2)
            s = max(s + size if s < 0 else s, 0)
            e = e + size if e < 0 else min(e, size - 1)
            lists[k] = lst[s:e + 1] if s <= e else []
        elif c == "SADD":
            sets.setdefault(k, set()).add(r.field)
        elif c == "SREM":
            sets.get(k, set()).discard(r.field)
        elif c == "SMOVE":
            if r.field in sets.get(k, set()):
                sets[k].discard(r.field)
                sets.setdefault(r.value, set()).add(r.field)
        elif c == "ZADD":
            zsets.setdefault(k, {})[r.field] = float(r.score)
        elif c == "ZINCRBY":
            z = zsets.setdefault(k, {})
            z[r.field] = z.get(r.field, 0.0) + float(r.score)
        elif c == "ZREM":
            zsets.get(k, {}).pop(r.field, None)
    return strings, hashes, lists, sets, zsets
