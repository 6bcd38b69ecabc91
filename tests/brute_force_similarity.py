"""Plain-Python statements of prompt normalization, shingles and similar pairs, for checking."""
import re

import brute_force as R
WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200b)) + "    　"
WSR = "[" + re.escape(WS) + "]+"
def norm(p):
    p = re.sub("^" + WSR + "|" + WSR + "$", "", p)
    p = re.sub(WSR, " ", p)
    return "".join("i" if ch == "İ" else (ch.lower() if len(ch.lower()) == 1 else ch) for ch in p)
def shingles(n):
    w = n.split(" ")
    if len(w) < 3: return frozenset()
    return frozenset(" ".join(w[i:i+3]) for i in range(len(w) - 2))
def pairs(d, t=0.8):
    prompts = {norm(r["prompt"]) for r in R.load(d, "request_logs") if r["prompt"] is not None}
    sets = sorted(((p, shingles(p)) for p in prompts if shingles(p)), key=lambda x: len(x[1]))
    out = {}
    for i, (a, sa) in enumerate(sets):
        for b, sb in sets[i+1:]:
            if len(sb) * t > len(sa) and len(sa) < len(sb) * t: break
            if 5 * len(sa) < 4 * len(sb): break
            j = len(sa & sb) / len(sa | sb)
            if j >= t:
                out[(min(a, b), max(a, b))] = j
    return out
