"""Sixty-one candlestick patterns, based on Nison, *Japanese Candlestick Charting Techniques* (1991).

Each rule is a SQL condition on the :data:`MEASURES` and :data:`FLAGS` of a few bars: ``b0.close`` is the current
bar's close, and ``b2.long`` is true if the bar at lag 2 is long. A pattern's column is 100 for a bullish match,
-100 for a bearish match and 0 otherwise, including when any bar it depends on has a missing price.
"""

import re
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple

from quotemill.functions.windows import lag, running_aggregate, trailing_aggregate
from quotemill.indicators.panel import Indicator
from quotemill.indicators.windowed import BAR_INDEX

_BODY = "abs(close - open)"
_UPPER = "(high - greatest(open, close))"
_LOWER = "(least(open, close) - low)"

# Thresholds such as long, short and near are relative to trailing averages that exclude the current bar.
_TRAILING_AVERAGES = {
    name: f"{trailing_aggregate(f'sum({measure})', window_size, ending=1)} / {window_size}"
    for name, measure, window_size in (
        ("_usual_body", _BODY, 10),
        ("_usual_shadows", f"{_UPPER} + {_LOWER}", 10),
        ("_usual_range", "high - low", 10),
        ("_latest_range", "high - low", 5),
    )
}

MEASURES = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "top": "greatest(open, close)",
    "bottom": "least(open, close)",
    "body": _BODY,
    "upper": _UPPER,
    "lower": _LOWER,
    "sign": "if(close >= open, 1, -1)",
    "tiny": "0.1D * _usual_range",
    "modest": "0.5D * _usual_shadows",
    "equal": "0.05D * _latest_range",
    "near": "0.2D * _latest_range",
    "far": "0.6D * _latest_range",
}
FLAGS = {
    "white": "close >= open",
    "black": "close < open",
    "long": f"{_BODY} > _usual_body",
    "short": f"{_BODY} < _usual_body",
    "doji": f"{_BODY} <= {MEASURES['tiny']}",
}
_BAR_FIELD = re.compile(r"\bb(?P<back>\d)\.(?P<field>\w+)")

BULLISH, BEARISH = "100", "-100"


class Pattern(NamedTuple):
    """A rule that emits ``signal`` when all ``conditions`` are true.

    The current bar and the preceding ``lookback`` bars must have no missing prices.
    """

    lookback: int
    signal: str
    conditions: tuple[str, ...]


Patterns = Mapping[str, Pattern]


def candle_patterns(patterns: Patterns | None = None) -> Indicator:
    """Build an indicator with one integer column per pattern. Defaults to :func:`all_patterns`."""
    bar_formulas = {}
    window_formulas = {
        "_last_gap": running_aggregate("max(if(open + high + low IS NULL, _bar, -1))")
    }

    def resolve_column(match: re.Match) -> str:
        """Register the helper columns for a bar field reference and return the column name to substitute.

        The columns are never null, so rules need no null checks. The lookback check already masks missing prices.
        """
        field, offset = match["field"], int(match["back"])
        formula, default = (
            (FLAGS[field], "false") if field in FLAGS else (MEASURES[field], "0")
        )
        current_col = f"_candle_{field}_0"
        name = f"_candle_{field}_{offset}"
        bar_formulas[current_col] = f"coalesce({formula}, {default})"
        if offset:
            window_formulas[name] = lag(current_col, offset, default=default)
        return name

    outputs = {}
    for name, (lookback, signal, conditions) in (
        all_patterns() if patterns is None else patterns
    ).items():
        outputs[name] = _BAR_FIELD.sub(
            resolve_column,
            f"if({_all_of(conditions)} AND _bar - _last_gap > {lookback}, {signal}, 0)",
        )
    return Indicator(
        helpers=[{**BAR_INDEX, **_TRAILING_AVERAGES}, bar_formulas, window_formulas],
        outputs=outputs,
    )


def all_patterns(penetration: float = 0.0) -> Patterns:
    """Return all patterns by name. ``penetration`` is the fraction of a long body that a reversal must retrace."""
    families = (
        doji_patterns(),
        body_shape_patterns(),
        hammer_patterns(),
        engulfing_and_harami_patterns(),
        star_patterns(penetration),
        neckline_patterns(penetration),
        matching_price_patterns(),
        gap_reversal_patterns(),
        gap_continuation_patterns(),
        crow_patterns(),
        white_advance_patterns(),
        bottom_reversal_patterns(),
        strike_and_breakaway_patterns(),
        five_bar_continuation_patterns(penetration),
        hikkake_patterns(),
    )
    return dict(sorted(item for family in families for item in family.items()))


def doji_patterns() -> Patterns:
    """Return patterns where the open and close are nearly equal, distinguished by shadow length."""

    def make_doji(*conditions: str) -> Pattern:
        return _make_pattern(10, BULLISH, "b0.doji", *conditions)

    midpoint = "(b0.high + b0.low) / 2"
    return {
        "cdldoji": make_doji(),
        "cdldragonflydoji": make_doji("b0.upper < b0.tiny", "b0.lower > b0.tiny"),
        "cdlgravestonedoji": make_doji("b0.lower < b0.tiny", "b0.upper > b0.tiny"),
        "cdllongleggeddoji": make_doji("greatest(b0.upper, b0.lower) > b0.body"),
        "cdltakuru": make_doji("b0.upper < b0.tiny", "b0.lower > 2 * b0.body"),
        "cdlrickshawman": make_doji(
            "least(b0.upper, b0.lower) > b0.body",
            f"b0.bottom <= {midpoint} + b0.near",
            f"b0.top >= {midpoint} - b0.near",
        ),
    }


def body_shape_patterns() -> Patterns:
    """Return single-bar patterns classified by body and shadow size. The bar's colour sets the signal's sign."""

    def make_shape(*conditions: str) -> Pattern:
        return _make_pattern(10, _continuation_signal("b0"), *conditions)

    return {
        "cdlmarubozu": make_shape("b0.long", _has_very_short_shadows("b0")),
        "cdlbelthold": make_shape(_is_belt_hold("b0")),
        "cdlclosingmarubozu": make_shape(
            "b0.long", "if(b0.white, b0.upper, b0.lower) < b0.tiny"
        ),
        "cdllongline": make_shape(
            "b0.long", "greatest(b0.upper, b0.lower) < b0.modest"
        ),
        "cdlshortline": make_shape(
            "b0.short", "greatest(b0.upper, b0.lower) < b0.modest"
        ),
        "cdlspinningtop": make_shape("b0.short", "least(b0.upper, b0.lower) > b0.body"),
        "cdlhighwave": make_shape(
            "b0.short", "least(b0.upper, b0.lower) > 2 * b0.body"
        ),
    }


def hammer_patterns() -> Patterns:
    """Return patterns with a short body at one end of the bar's range, near or beyond an end of the previous bar."""
    is_hammer = "b0.short AND b0.lower > b0.body AND b0.upper < b0.tiny"
    is_inverted_hammer = "b0.short AND b0.upper > b0.body AND b0.lower < b0.tiny"
    return {
        "cdlhammer": _make_pattern(
            11, BULLISH, is_hammer, "b0.bottom <= b1.low + b1.near"
        ),
        "cdlhangingman": _make_pattern(
            11, BEARISH, is_hammer, "b0.bottom >= b1.high - b1.near"
        ),
        "cdlinvertedhammer": _make_pattern(
            11, BULLISH, is_inverted_hammer, _is_body_above("b1", "b0")
        ),
        "cdlshootingstar": _make_pattern(
            11, BEARISH, is_inverted_hammer, _is_body_above("b0", "b1")
        ),
    }


def engulfing_and_harami_patterns() -> Patterns:
    """Return patterns where one body is strictly inside an adjacent one, with or without third-bar confirmation."""
    is_harami = f"b1.long AND NOT b0.long AND {_is_body_inside('b0', 'b1')}"
    return {
        "cdlengulfing": _make_pattern(
            2,
            _continuation_signal("b0"),
            "b0.sign != b1.sign",
            _is_body_inside("b1", "b0"),
        ),
        "cdl3outside": _make_pattern(
            3,
            _continuation_signal("b1"),
            "b1.sign != b2.sign",
            _is_body_inside("b2", "b1"),
            _follows_bar_direction("b1", "b1.close", "b0.close"),
        ),
        "cdlharami": _make_pattern(11, _reversal_signal("b1"), is_harami),
        "cdlharamicross": _make_pattern(
            11,
            _reversal_signal("b1"),
            "b1.long AND b0.doji",
            _is_body_inside("b0", "b1"),
        ),
        "cdlhomingpigeon": _make_pattern(
            11, BULLISH, is_harami, "b1.black AND b0.black"
        ),
        "cdl3inside": _make_pattern(
            12,
            _reversal_signal("b2"),
            "b2.long AND NOT b1.long AND b0.sign != b2.sign",
            _is_body_inside("b1", "b2"),
            _follows_bar_direction("b0", "b2.open", "b0.close"),
        ),
    }


def star_patterns(penetration: float = 0.0) -> Patterns:
    """Return patterns where a small body gaps away from a long one, optionally followed by a long reversal bar."""

    def is_star(bar: str, prev_bar: str) -> str:
        return f"{prev_bar}.long AND if({prev_bar}.white, {_is_body_above(bar, prev_bar)}, {_is_body_above(prev_bar, bar)})"

    def make_reversal(*conditions: str) -> Pattern:
        has_retraced = _follows_bar_direction(
            "b0", f"b2.close + b0.sign * {penetration}D * b2.body", "b0.close"
        )
        return _make_pattern(
            12,
            _continuation_signal("b0"),
            is_star("b1", "b2"),
            "b0.long AND b0.sign != b2.sign",
            has_retraced,
            *conditions,
        )

    return {
        "cdldojistar": _make_pattern(
            11, _reversal_signal("b1"), "b0.doji", is_star("b0", "b1")
        ),
        "cdleveningstar": make_reversal("b2.white AND NOT b1.long"),
        "cdlmorningstar": make_reversal("b2.black AND NOT b1.long"),
        "cdleveningdojistar": make_reversal("b2.white AND b1.doji"),
        "cdlmorningdojistar": make_reversal("b2.black AND b1.doji"),
        "cdlabandonedbaby": make_reversal(
            "b1.doji",
            "if(b2.white, b1.low > greatest(b0.high, b2.high), b1.high < least(b0.low, b2.low))",
        ),
    }


def neckline_patterns(penetration: float = 0.0) -> Patterns:
    """Return patterns where a bar opens beyond a long bar and retraces into it, distinguished by retracement depth."""
    is_rebound = "b1.long AND b1.black AND b0.white AND b0.open < b1.low"
    midpoint = "b1.close + b1.body / 2"
    return {
        "cdldarkcloudcover": _make_pattern(
            11,
            BEARISH,
            "b1.long AND b1.white AND b0.black AND b0.open > b1.high",
            _is_increasing(
                "b1.open", "b0.close", f"b1.close - {penetration}D * b1.body"
            ),
        ),
        "cdlonneck": _make_pattern(
            11, BEARISH, is_rebound, "abs(b0.close - b1.low) <= b1.equal"
        ),
        "cdlinneck": _make_pattern(
            11,
            BEARISH,
            is_rebound,
            "b0.close >= b1.close",
            "b0.close <= b1.close + b1.equal",
        ),
        "cdlthrusting": _make_pattern(
            11,
            BEARISH,
            is_rebound,
            "b0.close > b1.close + b1.equal",
            f"b0.close <= {midpoint}",
        ),
        "cdlpiercing": _make_pattern(
            11,
            BULLISH,
            is_rebound,
            "b0.long",
            _is_increasing(midpoint, "b0.close", "b1.open"),
        ),
    }


def matching_price_patterns() -> Patterns:
    """Return patterns where two bars have nearly equal closes or opens."""
    closes_match = "abs(b0.close - b1.close) <= b1.equal"
    return {
        "cdlcounterattack": _make_pattern(
            11,
            _continuation_signal("b0"),
            "b1.long AND b0.long AND b0.sign != b1.sign",
            closes_match,
        ),
        "cdlmatchinglow": _make_pattern(
            6, BULLISH, "b1.black AND b0.black", closes_match
        ),
        "cdlseparatinglines": _make_pattern(
            11,
            _continuation_signal("b0"),
            "b0.sign != b1.sign",
            "abs(b0.open - b1.open) <= b1.equal",
            _is_belt_hold("b0"),
        ),
        "cdlsticksandwich": _make_pattern(
            7,
            BULLISH,
            "b2.black AND b1.white AND b0.black AND b1.low > b2.close",
            "abs(b0.close - b2.close) <= b2.equal",
        ),
    }


def gap_reversal_patterns() -> Patterns:
    """Return reversal patterns that span a price gap."""
    kicking_conditions = (
        "b1.long AND b0.long AND b0.sign != b1.sign",
        _has_very_short_shadows("b1"),
        _has_very_short_shadows("b0"),
        "if(b0.white, b0.low > b1.high, b0.high < b1.low)",
    )
    return {
        "cdlkicking": _make_pattern(
            11, _continuation_signal("b0"), *kicking_conditions
        ),
        "cdlkickingbylength": _make_pattern(
            11, "100 * if(b0.body > b1.body, b0.sign, b1.sign)", *kicking_conditions
        ),
        "cdltristar": _make_pattern(
            12,
            f"if({_is_body_above('b1', 'b2')}, {BEARISH}, {BULLISH})",
            "greatest(b2.body, b1.body, b0.body) <= b2.tiny",
            f"{_is_body_above('b1', 'b2')} AND b0.top < b1.top OR {_is_body_above('b2', 'b1')} AND b0.bottom > b1.bottom",
        ),
    }


def gap_continuation_patterns() -> Patterns:
    """Return patterns with a gap between two bodies and a third bar that tests the gap."""
    return {
        "cdlgapsidesidewhite": _make_pattern(
            7,
            f"if({_is_body_above('b1', 'b2')}, {BULLISH}, {BEARISH})",
            "b1.white AND b0.white",
            "least(b1.bottom, b0.bottom) > b2.top OR greatest(b1.top, b0.top) < b2.bottom",
            "abs(b0.body - b1.body) <= b1.near AND abs(b0.open - b1.open) <= b1.equal",
        ),
        "cdltasukigap": _make_pattern(
            7,
            _continuation_signal("b1"),
            _follows_bar_direction(
                "b1",
                "if(b1.white, b2.top, b2.bottom)",
                "b0.close",
                "b1.open",
                "b0.open",
                "b1.close",
            ),
            "abs(b1.body - b0.body) < b1.near",
        ),
        "cdlxsidegap3methods": _make_pattern(
            2,
            _continuation_signal("b1"),
            _follows_bar_direction(
                "b1",
                "b2.open",
                "b0.close",
                "b2.close",
                "b1.open",
                "b0.open",
                "b1.close",
            ),
        ),
    }


def crow_patterns() -> Patterns:
    """Return patterns where two or three black bars end an uptrend."""
    two_crows_condition = (
        "b2.long AND b2.white AND b1.black AND b0.black AND b1.close > b2.close"
    )
    three_crows_conditions = (
        *(f"{bar}.black AND {bar}.lower < {bar}.tiny" for bar in ("b2", "b1", "b0")),
        _is_increasing("b0.close", "b1.close", "b2.close"),
    )
    return {
        "cdl2crows": _make_pattern(
            12,
            BEARISH,
            two_crows_condition,
            _opens_inside_body("b0", "b1"),
            _is_increasing("b2.open", "b0.close", "b2.close"),
        ),
        "cdlupsidegap2crows": _make_pattern(
            12,
            BEARISH,
            two_crows_condition,
            "NOT b1.long AND b0.open > b1.open",
            _is_increasing("b2.close", "b0.close", "b1.close"),
        ),
        "cdl3blackrows": _make_pattern(
            13,
            BEARISH,
            *three_crows_conditions,
            "b3.white AND b3.high > b2.close",
            _opens_inside_body("b1", "b2"),
            _opens_inside_body("b0", "b1"),
        ),
        "cdlidentical3crows": _make_pattern(
            12,
            BEARISH,
            *three_crows_conditions,
            "abs(b1.open - b2.close) <= b2.equal",
            "abs(b0.open - b1.close) <= b1.equal",
        ),
    }


def white_advance_patterns() -> Patterns:
    """Return patterns of three rising white bars with sustained or weakening momentum."""
    advance_conditions = (
        "b2.white AND b1.white AND b0.white",
        _is_increasing("b2.close", "b1.close", "b0.close"),
        "b1.open > b2.open AND b1.open <= b2.close + b2.near",
    )
    opens_in_or_near_body = "b0.open > b1.open AND b0.open <= b1.close + b1.near"
    weakening_conditions = (
        "b1.body < b2.body - b2.far AND b0.body < b1.body + b1.near",
        "b0.body < b1.body - b1.far",
        "b0.body < b1.body AND b1.body < b2.body AND (b0.upper > b0.modest OR b1.upper > b1.modest)",
        "b0.body < b1.body AND b0.upper > b0.body",
    )
    return {
        "cdl3whitesoldiers": _make_pattern(
            12,
            BULLISH,
            *advance_conditions,
            opens_in_or_near_body,
            "b2.upper < b2.tiny AND b1.upper < b1.tiny AND b0.upper < b0.tiny",
            "b1.body > b2.body - b2.far AND b0.body > b1.body - b1.far AND b0.long",
        ),
        "cdlstalledpattern": _make_pattern(
            12,
            BEARISH,
            *advance_conditions,
            "b2.long AND b1.long AND b1.upper < b1.tiny",
            "b0.short AND b0.open >= b1.close - b0.body - b1.near",
        ),
        "cdladvancedblock": _make_pattern(
            12,
            BEARISH,
            *advance_conditions,
            opens_in_or_near_body,
            "b2.long AND b2.upper < b2.modest",
            " OR ".join(weakening_conditions),
        ),
    }


def bottom_reversal_patterns() -> Patterns:
    """Return patterns where a run of black bars loses momentum or reverses."""
    return {
        "cdl3starsinsouth": _make_pattern(
            12,
            BULLISH,
            "b2.black AND b2.long AND b2.lower > b2.body",
            "b1.black AND b1.body < b2.body AND b1.lower > b1.tiny",
            "b1.open > b2.close AND b1.open <= b2.high AND b1.low >= b2.low AND b1.low < b2.close",
            "b0.black AND b0.short AND b0.low > b1.low AND b0.high < b1.high",
            _has_very_short_shadows("b0"),
        ),
        "cdlconcealbabyswall": _make_pattern(
            13,
            BULLISH,
            "b3.black AND b2.black AND b1.black AND b0.black",
            _has_very_short_shadows("b3"),
            _has_very_short_shadows("b2"),
            _is_increasing("b1.open", "b2.close", "b1.high", "b0.high"),
            "b1.upper > b1.tiny AND b0.low < b1.low",
        ),
        "cdlladderbottom": _make_pattern(
            14,
            BULLISH,
            "b4.black AND b3.black AND b2.black AND b1.black AND b0.white",
            _is_increasing("b2.open", "b3.open", "b4.open"),
            _is_increasing("b2.close", "b3.close", "b4.close"),
            "b1.upper > b1.tiny AND b0.open > b1.open AND b0.close > b1.high",
        ),
        "cdlunique3river": _make_pattern(
            12,
            BULLISH,
            "b2.black AND b2.long",
            "b1.black AND b1.close > b2.close AND b1.open <= b2.open AND b1.low < b2.low",
            "b0.white AND b0.short AND b0.open > b1.low",
        ),
    }


def strike_and_breakaway_patterns() -> Patterns:
    """Return patterns where a single bar in the opposite direction retraces a run of bars."""
    return {
        "cdl3linestrike": _make_pattern(
            8,
            _continuation_signal("b1"),
            "b3.sign = b1.sign AND b2.sign = b1.sign AND b0.sign != b1.sign",
            _follows_bar_direction("b1", "b3.close", "b2.close", "b1.close", "b0.open"),
            _follows_bar_direction("b1", "b0.close", "b3.open"),
            "b2.open >= b3.bottom - b3.near AND b2.open <= b3.top + b3.near",
            "b1.open >= b2.bottom - b2.near AND b1.open <= b2.top + b2.near",
        ),
        "cdlbreakaway": _make_pattern(
            14,
            _continuation_signal("b0"),
            "b4.long AND b3.sign = b4.sign AND b1.sign = b4.sign AND b0.sign != b4.sign",
            _follows_bar_direction("b4", "b3.high", "b2.high", "b1.high"),
            _follows_bar_direction("b4", "b3.low", "b2.low", "b1.low"),
            _follows_bar_direction("b4", "b4.close", "b0.close", "b3.open"),
        ),
    }


def five_bar_continuation_patterns(penetration: float = 0.0) -> Patterns:
    """Return patterns with a long bar, three short consolidation bars and a bar that resumes the trend.

    A mat hold must retrace less than ``penetration`` of the long body, so it never matches when that is 0.
    """
    consolidation_conditions = (
        "b4.long AND b3.short AND b2.short AND b1.short AND b0.sign = b4.sign",
        _follows_bar_direction("b4", "b1.close", "b0.open"),
    )
    retracement_limit = f"b4.close - {penetration}D * b4.body"
    return {
        "cdlrisefall3methods": _make_pattern(
            14,
            _continuation_signal("b4"),
            *consolidation_conditions,
            *(
                f"{bar}.sign != b4.sign AND {bar}.bottom < b4.high AND {bar}.top > b4.low"
                for bar in ("b3", "b2", "b1")
            ),
            _follows_bar_direction("b4", "b1.close", "b2.close", "b3.close"),
            _follows_bar_direction("b4", "b4.close", "b0.close"),
            "b0.long",
        ),
        "cdlmathold": _make_pattern(
            14,
            BULLISH,
            *consolidation_conditions,
            "b4.white AND b3.black AND b3.close > b4.close",
            _is_increasing(retracement_limit, "b2.bottom", "b4.close"),
            _is_increasing(retracement_limit, "b1.bottom", "b4.close"),
            _is_increasing("b1.top", "b2.top", "b3.open"),
            "b0.close > greatest(b3.high, b2.high, b1.high)",
        ),
    }


def hikkake_patterns() -> Patterns:
    """Return patterns for an inside-bar false breakout (+/-100) and its first confirming close within 3 bars (+/-200).

    A newer setup replaces an unconfirmed one. The modified form requires two consecutive inside bars, the
    first of which closes near the end of its range on the breakout side.
    """

    def detect_setup(offset: int, modified: bool) -> str:
        """Build an expression that is 1 if the bar at lag ``offset`` is a bullish setup, -1 if bearish, else 0."""
        bar, inside, outer, outermost = (f"b{offset + i}" for i in range(4))
        common = [f"{inside}.high < {outer}.high AND {inside}.low > {outer}.low"]
        bullish = [f"{bar}.high < {inside}.high AND {bar}.low < {inside}.low"]
        bearish = [f"{bar}.high > {inside}.high AND {bar}.low > {inside}.low"]
        if modified:
            common.append(
                f"{outer}.high < {outermost}.high AND {outer}.low > {outermost}.low"
            )
            bullish.append(f"{outer}.close <= {outer}.low + {outer}.near")
            bearish.append(f"{outer}.close >= {outer}.high - {outer}.near")
        return f"if({_all_of(common)}, CASE WHEN {_all_of(bullish)} THEN 1 WHEN {_all_of(bearish)} THEN -1 ELSE 0 END, 0)"

    def is_first_confirmation(offset: int, comparison: str) -> str:
        return _all_of(
            [
                f"b0.close {comparison}",
                *(f"NOT b{i}.close {comparison}" for i in range(1, offset)),
            ]
        )

    def build_signal(modified: bool) -> str:
        confirmation = "0"
        for offset in (3, 2, 1):
            confirmation = f"""CASE {detect_setup(offset, modified)}
                WHEN 1 THEN if({is_first_confirmation(offset, f"> b{offset + 1}.high")}, 200, 0)
                WHEN -1 THEN if({is_first_confirmation(offset, f"< b{offset + 1}.low")}, -200, 0)
                ELSE {confirmation} END"""
        return f"CASE {detect_setup(0, modified)} WHEN 1 THEN {BULLISH} WHEN -1 THEN {BEARISH} ELSE {confirmation} END"

    return {
        "cdlhikkake": _make_pattern(5, build_signal(modified=False)),
        "cdlhikkakemod": _make_pattern(10, build_signal(modified=True)),
    }


def _make_pattern(lookback: int, signal: str, *conditions: str) -> Pattern:
    return Pattern(lookback, signal, conditions)


def _all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def _continuation_signal(bar: str) -> str:
    """Return a bullish signal for a white bar and a bearish signal for a black bar."""
    return f"100 * {bar}.sign"


def _reversal_signal(bar: str) -> str:
    """Return a bearish signal for a white bar and a bullish signal for a black bar."""
    return f"-100 * {bar}.sign"


def _is_increasing(*prices: str) -> str:
    """Check that the prices are strictly increasing."""
    return " AND ".join(f"{lower} < {higher}" for lower, higher in pairwise(prices))


def _follows_bar_direction(bar: str, *prices: str) -> str:
    """Check that the prices rise for a white bar and fall for a black bar, so one rule covers both directions."""
    return _is_increasing(*(f"{bar}.sign * ({price})" for price in prices))


def _is_body_above(upper: str, lower: str) -> str:
    """Check that the body of ``upper`` is entirely above the body of ``lower``."""
    return f"{upper}.bottom > {lower}.top"


def _is_body_inside(inner: str, outer: str) -> str:
    """Check that the body of ``inner`` is strictly inside the body of ``outer``."""
    return f"{inner}.bottom > {outer}.bottom AND {inner}.top < {outer}.top"


def _opens_inside_body(bar: str, prev_bar: str) -> str:
    return _is_increasing(f"{prev_bar}.bottom", f"{bar}.open", f"{prev_bar}.top")


def _has_very_short_shadows(bar: str) -> str:
    """Check that both shadows are shorter than the ``tiny`` threshold."""
    return f"greatest({bar}.upper, {bar}.lower) < {bar}.tiny"


def _is_belt_hold(bar: str) -> str:
    """Check that the bar is long and opens near its low if white, or near its high if black."""
    return f"{bar}.long AND if({bar}.white, {bar}.lower, {bar}.upper) < {bar}.tiny"
