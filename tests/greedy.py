"""A plain, sequential statement of the lot-matching rule, used as the
yardstick for the set-based Spark implementation.

Lots of one holder and symbol are taken newest first (time descending;
within a minute and side, lower price, then smaller quantity, then smaller
counterparty).  The newest open sell is matched against the newest open buy
strictly earlier than it; a buy that is not strictly earlier is discarded.
"""

from __future__ import annotations


def _key(lot):
    time, counterparty, freq, price = lot
    return (-time, price, freq, "" if counterparty is None else counterparty)


def match_group(buys, sells, weight=None):
    """Returns (t, nplus, pairs) for one holder and symbol.

    ``buys`` and ``sells`` are lists of (time, counterparty, freq, price).
    ``weight(sell_time, buy_time)`` scales each pair's profit (default 1)."""
    bs = sorted(buys, key=_key)
    ss = sorted(sells, key=_key)
    bq = [b[2] for b in bs]
    sq = [s[2] for s in ss]
    i = j = 0
    t = nplus = 0.0
    pairs = []
    while i < len(ss) and j < len(bs):
        s, b = ss[i], bs[j]
        if b[0] >= s[0]:
            j += 1
            continue
        q = min(sq[i], bq[j])
        w = 1.0 if weight is None else weight(s[0], b[0])
        t += w * q * (s[3] - b[3])
        nplus += q * b[3]
        pairs.append((s[0], s[1], s[3], b[0], b[1], b[3], q))
        sq[i] -= q
        bq[j] -= q
        if sq[i] == 0:
            i += 1
        if bq[j] == 0:
            j += 1
    return t, nplus, pairs


def match_all(legs):
    """``legs``: iterable of (shcode, symbol, side, time, counterparty, freq, price).

    Unusable lots (NULL time, quantity or price, or quantity <= 0) are
    dropped first.  Returns {(shcode, symbol): (t, nplus, pairs)}."""
    groups: dict = {}
    for shcode, symbol, side, time, cp, freq, price in legs:
        if shcode is None or symbol is None or time is None or freq is None or price is None or freq <= 0:
            continue
        g = groups.setdefault((shcode, symbol), ([], []))
        (g[0] if side == "B" else g[1]).append((time, cp, freq, price))
    return {k: match_group(b, s) for k, (b, s) in groups.items()}
