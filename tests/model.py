"""Plain-Python statement of what the post jobs return, used to check Spark.

It reads the same Parquet tables with pyarrow and applies the rules message
by message, the slow and obvious way.  Only the tests use it.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow.parquet as pq
import regex

MAX_MS = 253402300799999
PUNCT = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
SPECIAL = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l"}
SEP = regex.compile(r"[^\p{L}\p{N}]+")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v) -> bool:
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


def reason_of(value: str):
    try:
        d = json.loads(value)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(d, dict):
        return "not_json", None
    if "text" not in d and "user" not in d:
        return "not_post", d
    ts = d.get("timestamp_ms")
    ts_text = ts if isinstance(ts, str) else (str(ts) if is_int(ts) else None)
    if ts_text is None or not ts_text.isdigit() or int(ts_text) > MAX_MS:
        return "bad_timestamp", d
    user = d.get("user") if isinstance(d.get("user"), dict) else None
    ent = d.get("entities") if isinstance(d.get("entities"), dict) else None
    idv = d.get("id")
    id_ok = is_int(idv) and idv >= 0 or (isinstance(idv, str) and idv.isdigit())
    counts = [d.get("retweet_count"), d.get("favorite_count")]
    if user is not None:
        counts += [user.get("followers_count"), user.get("friends_count")]
    missing = (
        not id_ok
        or text_of(d) is None
        or not isinstance(d.get("source"), str)
        or ent is None
        or not isinstance(ent.get("hashtags"), list)
        or not isinstance(ent.get("user_mentions"), list)
        or user is None
        or not isinstance(user.get("screen_name"), str)
        or not isinstance(user.get("verified"), bool)
        or not isinstance(user.get("geo_enabled"), bool)
        or not all(is_int(c) for c in counts)
    )
    if missing:
        return "missing_field", d
    if not all(-(2**31) <= c < 2**31 for c in counts):
        return "out_of_range", d
    return None, d


def text_of(d: dict):
    et = d.get("extended_tweet")
    if isinstance(et, dict) and et.get("full_text") is not None:
        return et["full_text"]
    rt = d.get("retweeted_status")
    if isinstance(rt, dict):
        ret = rt.get("extended_tweet")
        if isinstance(ret, dict) and ret.get("full_text") is not None:
            return ret["full_text"]
    return d.get("text")


def source_class(s: str) -> str:
    if "android" in s.lower():
        return "Android"
    if "iphone" in s.lower():
        return "iPhone"
    if "Web Client" in s:
        return "Web Client"
    return "Otros"


def fold(ch: str) -> str:
    if ch in SPECIAL:
        return SPECIAL[ch]
    d = unicodedata.normalize("NFD", ch)
    if len(d) > 1 and d[0].isascii() and d[0].isalpha() and all(unicodedata.combining(m) for m in d[1:]):
        return d[0]
    return ch


def normalize(location: str) -> str:
    return "".join(fold(c) for c in location.lower() if c not in PUNCT)


def blank(key: str) -> bool:
    return key.strip() == "" or all(c.isspace() for c in key)


def tokens(text: str) -> list[str]:
    return [t for t in SEP.split(text.lower()) if t]


def import_value(value):
    try:
        arr = json.loads(value)
    except (ValueError, TypeError):
        return None, None
    if isinstance(arr, list) and len(arr) == 2 and all(is_num(x) for x in arr):
        return float(arr[0]), float(arr[1])
    return None, None


@dataclass
class Model:
    folder: str

    def __post_init__(self):
        self.messages = table(self.folder, "post_messages")
        self.rules = sorted(table(self.folder, "topic_rules"), key=lambda r: r["rule_order"])
        self.cache = {r["key"]: import_value(r["value"]) for r in table(self.folder, "geocode_cache")}
        self.gazetteer = {r["address_key"]: (r["lon"], r["lat"]) for r in table(self.folder, "gazetteer")}
        self.phrases = []
        for r in self.rules:
            for p in r["topics"] or []:
                w = tokens(p)
                if w:
                    self.phrases.append(w)
        self.rows = []
        self.reasons = {}
        for m in self.messages:
            reason, d = reason_of(m["value"])
            key = (m["kafka_partition"], m["kafka_offset"])
            self.reasons[key] = reason
            if reason is None:
                self.rows.append(self.enrich(m, d))

    def topics(self, text: str) -> list[str]:
        low = text.lower()
        out = []
        for r in self.rules:
            if any(k in low for k in (r["keywords"] or [])) and r["name"] not in out:
                out.append(r["name"])
        return out

    def enrich(self, m: dict, d: dict) -> dict:
        text = text_of(d)
        user, ent = d["user"], d["entities"]
        coords = d.get("coordinates")
        point = coords.get("coordinates") if isinstance(coords, dict) else None
        place = d.get("place")
        vertex = None
        if isinstance(place, dict) and isinstance(place.get("bounding_box"), dict):
            box = place["bounding_box"].get("coordinates")
            if isinstance(box, list) and box and isinstance(box[0], list) and box[0]:
                vertex = box[0][0]
        loc_text = user.get("location")
        key = normalize(loc_text) if isinstance(loc_text, str) else None
        geo = None
        method = "none"
        if point is not None:
            location, method = [float(x) for x in point], "point"
        elif vertex is not None:
            location, method = [float(x) for x in vertex], "place"
        else:
            location = None
            if key is not None and not blank(key):
                lon, lat = self.cache[key] if key in self.cache else self.gazetteer.get(key, (None, None))
                geo = (lon, lat)
                if lon is not None and lat is not None and not (lon == 0 and lat == 0):
                    location, method = [lon, lat], "profile"
        ts = d["timestamp_ms"] if isinstance(d["timestamp_ms"], str) else str(d["timestamp_ms"])
        ps = d.get("possibly_sensitive")
        return {
            "id": str(d["id"]),
            "topics": self.topics(text),
            "text": text,
            "source": source_class(d["source"]),
            "retweet_count": d["retweet_count"],
            "favorite_count": d["favorite_count"],
            "hashtags_count": len(ent["hashtags"]),
            "user_mentions_count": len(ent["user_mentions"]),
            "user_name": user["screen_name"],
            "followers": user["followers_count"],
            "friends": user["friends_count"],
            "verified": user["verified"],
            "geo_enabled": user["geo_enabled"],
            "location": location,
            "longitude": location[0] if location else None,
            "latitude": location[1] if location else None,
            "sensitive": ps if isinstance(ps, bool) else False,
            "lang": d.get("lang"),
            "timestamp": ts,
            "date": datetime.fromtimestamp(int(ts) // 1000, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
            # internal
            "_key": (m["kafka_partition"], m["kafka_offset"]),
            "_arrival": (m["kafka_ts"], m["kafka_partition"], m["kafka_offset"]),
            "_method": method,
            "_tracked": any(all(w in set(tokens(text)) for w in ws) for ws in self.phrases),
            "_address_key": key,
            "_geo": geo,
        }

    def current(self) -> list[dict]:
        best: dict[str, dict] = {}
        for r in self.rows:
            if r["id"] not in best or r["_arrival"] > best[r["id"]]["_arrival"]:
                best[r["id"]] = r
        return list(best.values())
