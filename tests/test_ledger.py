"""Ledger jobs: the batch close against its SQL and the worked case, codec round trips,
and stage two equal to the close when nothing is stored yet."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import assert_same, duck_for
from kontor import schemas as S
from kontor.plans import ledger as PL


def test_close_matches_sql(spark, sf001):
    assert_same(PL.monthly_balances(spark, sf001), duck_for(sf001), PL.MONTHLY_BALANCES_SQL)


def test_close_matches_sql_odd(spark, odd_dir):
    assert_same(PL.monthly_balances(spark, odd_dir), duck_for(odd_dir), PL.MONTHLY_BALANCES_SQL)


def _line(i, voucher, period, code, side, amount, qty=None, name=None):
    return (i, voucher, 1, period, dt.date(period // 100, period % 100, 5), "made up for the test",
            None, code, name or code, "RMB", Decimal("1"), Decimal(amount), Decimal(amount), side,
            side, "kg", None if qty is None else Decimal(qty), Decimal("0"), 1)


def test_close_rejects_match_sql(spark, odd_dir):
    assert_same(PL.close_rejects(spark, odd_dir), duck_for(odd_dir), PL.CLOSE_REJECTS_SQL)


def _postings_brute_force(con, current=False):
    """Stage one written as plain Python over the message table; with ``current``,
    lines post under their own company and month and nocarry is always 0."""
    import json
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    from zoneinfo import ZoneInfo

    whole = re.compile(r"^[+-]?[0-9]+$")

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v)
        return str(v)

    def as_int(v):
        t = text(v)
        if t is None:
            return None, True
        if isinstance(v, float) or not whole.match(t):
            return None, False
        return int(t), True

    def as_dec(v, scale):
        t = text(v)
        if t is None:
            return None, True
        try:
            d = Decimal(t)
        except InvalidOperation:
            return None, False
        if not d.is_finite():
            return None, False
        return d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP), True

    def valid_period(p):
        return p is not None and 100001 <= p <= 999912 and 1 <= p % 100 <= 12

    out = []
    rows = con.execute('SELECT "partition", "offset", any_value(value) FROM voucher_messages '
                       'GROUP BY topic, "partition", "offset"').fetchall()
    for part, off, value in rows:
        if value is None or value.strip() == "":
            continue
        try:
            obj = json.loads(value)
        except ValueError:
            continue
        bare = isinstance(obj, list)
        if not bare and not isinstance(obj, dict):
            continue
        items = obj if bare else obj.get("items")
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            continue
        ok = True
        if not bare:
            hc, ok1 = as_int(obj.get("companyId"))
            hp, ok2 = as_int(obj.get("accountPeriod"))
            _, ok3 = as_int(obj.get("voucherId"))
            ok = ok1 and ok3
        parsed = []
        for it in items:
            c, a = as_int(it.get("companyId"))
            side, b = as_int(it.get("lendingDirection"))
            ms, e = as_int(it.get("voucherTime"))
            amt, f = as_dec(it.get("subjectAmount"), 2)
            q, g = as_dec(it.get("qty"), 8)
            checks = [a, b, e, f, g]
            for k in ["voucherItemsId", "voucherId", "subjectId", "voucherDirection", "subjectSort",
                      "accountPeriod"]:
                checks.append(as_int(it.get(k))[1])
            for k, sc in [("exchangeRate", 8), ("originalAmount", 2), ("notaxActPrice", 8)]:
                checks.append(as_dec(it.get(k), sc)[1])
            ok = ok and all(checks)
            day = None
            if ms is not None:
                day = dt.datetime.fromtimestamp(ms / 1000, ZoneInfo("Asia/Shanghai")).date()
            parsed.append((c, side, day, amt, q, text(it.get("subjectCode")), text(it.get("subjectFullName"))))
        if not ok:
            continue
        if not bare and not valid_period(hp):
            continue
        posts = []
        for c, side, day, amt, q, code, name in parsed:
            pc, pp = (c, day.year * 100 + day.month if day else None) if bare else (hc, hp)
            if pc is None or not valid_period(pp):
                ok = False
            if current:
                pc, pp = c, (day.year * 100 + day.month if day else None)
                if pc is None or pp is None:
                    continue
            posts.append((pc, pp, side, amt, q, code))
        if not ok:
            continue
        carry = current or any(name == S.CARRY_FORWARD_MARKER for *_, name in parsed)
        zero2, zero8 = Decimal("0.00"), Decimal("0E-8")
        for pc, pp, side, amt, q, code in posts:
            amt = amt if amt is not None else zero2
            q = q if q is not None else zero8
            deb, cred = side == 1, side == 2
            m = (amt if deb else zero2, q if deb else zero8, amt if cred else zero2,
                 q if cred else zero8, amt if deb and not carry else zero2,
                 amt if cred and not carry else zero2)
            for k in range(1, len(code or "") // 4 + 1):
                prefix = code[:4 * k]
                out.append((part, off, f"{pc}{prefix}", pc, pp, prefix, *m))
    return out
