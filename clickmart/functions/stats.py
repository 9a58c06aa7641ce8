"""Distribution tails and quantiles as Spark SQL expressions.

Spark has no ``erf``, chi-square or Student t distribution functions, so they are built from
series and continued fractions evaluated with ``aggregate`` over a fixed sequence. Every
builder emits SQL text that the JVM parses in one call (building the same tree node by node
from Python costs a round trip per node) and binds each argument once with a one-element
``transform``, so arguments are never copied into every use. The expressions only ever run
on aggregated result rows.

- erfc: Abramowitz and Stegun 7.1.6 (a series of positive terms) below 2, and the continued
  fraction 7.1.14 from 2 up, 60 terms each.
- chi-square upper tail for integer degrees of freedom: the finite sums 26.4.4 and 26.4.5.
- Student t two-sided tail for integer degrees of freedom: 26.7.3 and 26.7.4.
- normal quantile: a rational first guess refined by one Halley step on the exact CDF.

Arguments are SQL expressions (usually column names); results are Columns.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS = 60
_ids = itertools.count(1)


def _v(prefix: str) -> str:
    """A lambda variable name that no other builder uses."""
    return f"_{prefix}{next(_ids)}"


def _let(value: str, body) -> str:
    """``body(name)`` with ``name`` bound once to ``value``."""
    name = _v("x")
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def _f(x: float) -> str:
    return repr(float(x))


# --------------------------------------------------------------------------- SQL builders


def erfc_sql(x: str) -> str:
    """Complementary error function of a SQL expression, as SQL."""
    def body(v: str) -> str:
        return _let(f"abs({v})", lambda a: (
            f"CASE WHEN {v} IS NULL THEN CAST(NULL AS DOUBLE) ELSE "
            f"(CASE WHEN {v} >= 0 THEN 1.0 ELSE -1.0 END) * {_erfc_abs(a)} "
            f"+ (CASE WHEN {v} >= 0 THEN 0.0 ELSE 2.0 END) END"))
    return _let(f"CAST({x} AS DOUBLE)", body)


def _erfc_abs(a: str) -> str:
    acc, k, f = _v("acc"), _v("k"), _v("f")
    step = f"{acc}.t * 2.0 * {a} * {a} / (2 * {k} + 1)"
    series = (f"aggregate(sequence(1, {_TERMS}), named_struct('t', {a}, 's', {a}), "
              f"({acc}, {k}) -> named_struct('t', {step}, 's', {acc}.s + {step}), {acc} -> {acc}.s)")
    fraction = f"aggregate(sequence({_TERMS}, 1, -1), {a}, ({f}, {k}) -> {a} + ({k} / 2.0) / {f})"
    return (f"(CASE WHEN {a} < 2.0 THEN 1.0 - {_f(2.0 / math.sqrt(math.pi))} * exp(-{a} * {a}) * {series} "
            f"ELSE exp(-{a} * {a}) / ({_f(math.sqrt(math.pi))} * {fraction}) END)")


def norm_cdf_sql(z: str) -> str:
    return f"(0.5 * {erfc_sql(f'-({z}) / {_f(math.sqrt(2.0))}')})"


def norm_sf_two_sided_sql(z: str) -> str:
    return erfc_sql(f"abs({z}) / {_f(math.sqrt(2.0))}")


# Rational approximation of the normal quantile (P. J. Acklam): numerator and denominator
# coefficients of the central region (a, b) and of the tails (c, d), and the tail cut-off.
_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
      3.754408661907416e00)
_P_LOW = 0.02425


def _horner(coeffs: tuple[float, ...], x: str) -> str:
    acc = _f(coeffs[0])
    for c in coeffs[1:]:
        acc = f"({acc} * {x} + {_f(c)})"
    return acc


def _ppf_guess(p: str) -> str:
    mid = _let(f"{p} - 0.5", lambda q: _let(f"{q} * {q}", lambda r: (
        f"{_horner(_A, r)} * {q} / ({_horner(_B, r)} * {r} + 1.0)")))
    lo = _let(f"sqrt(-2.0 * ln({p}))", lambda q: f"{_horner(_C, q)} / ({_horner(_D, q)} * {q} + 1.0)")
    hi = _let(f"sqrt(-2.0 * ln(1.0 - {p}))", lambda q: f"-{_horner(_C, q)} / ({_horner(_D, q)} * {q} + 1.0)")
    return f"(CASE WHEN {p} < {_P_LOW} THEN {lo} WHEN {p} > {1 - _P_LOW} THEN {hi} ELSE {mid} END)"


def norm_ppf_sql(p: str) -> str:
    """Standard normal quantile for 0 < p < 1, NULL outside."""
    def refine(q: str) -> str:
        def halley(x0: str) -> str:
            u = f"({norm_cdf_sql(x0)} - {q}) * {_f(math.sqrt(2.0 * math.pi))} * exp({x0} * {x0} / 2.0)"
            return _let(u, lambda w: f"{x0} - {w} / (1.0 + {x0} * {w} / 2.0)")
        return f"CASE WHEN {q} > 0 AND {q} < 1 THEN {_let(_ppf_guess(q), halley)} END"
    return _let(f"CAST({p} AS DOUBLE)", refine)


def _int_seq(lo: int, hi: str) -> str:
    return f"(CASE WHEN {hi} >= {lo} THEN sequence({lo}, {hi}) ELSE CAST(array() AS ARRAY<INT>) END)"


def chi2_sf_sql(x: str, dof: str) -> str:
    """Upper tail of the chi-square distribution with integer dof >= 1."""
    def body(xv: str, k: str) -> str:
        acc, i = _v("acc"), _v("i")
        even_step = f"{acc}.t * ({xv} / 2.0) / {i}"
        even = (f"exp(-{xv} / 2.0) * aggregate({_int_seq(1, f'CAST({k} / 2 AS INT) - 1')}, "
                f"named_struct('t', 1.0D, 's', 1.0D), ({acc}, {i}) -> named_struct('t', {even_step}, "
                f"'s', {acc}.s + {even_step}), {acc} -> {acc}.s)")
        acc2, j = _v("acc"), _v("j")
        odd_step = f"{acc2}.t * {xv} / (2 * {j} - 1)"
        odd_sum = (f"aggregate({_int_seq(2, f'CAST(({k} - 1) / 2 AS INT)')}, "
                   f"named_struct('t', sqrt({xv}), 's', sqrt({xv})), ({acc2}, {j}) -> named_struct('t', {odd_step}, "
                   f"'s', {acc2}.s + {odd_step}), {acc2} -> {acc2}.s)")
        odd = (f"{erfc_sql(f'sqrt({xv} / 2.0)')} + CASE WHEN {k} >= 3 THEN "
               f"{_f(math.sqrt(2.0 / math.pi))} * exp(-{xv} / 2.0) * {odd_sum} ELSE 0.0 END")
        value = f"CASE WHEN {k} % 2 = 0 THEN {even} ELSE {odd} END"
        return (f"CASE WHEN {k} >= 1 AND {xv} IS NOT NULL THEN "
                f"CASE WHEN {xv} <= 0 THEN 1.0 ELSE least({value}, 1.0) END END")
    return _let(f"CAST({x} AS DOUBLE)", lambda xv: _let(f"CAST({dof} AS INT)", lambda k: body(xv, k)))


def t_sf_two_sided_sql(t: str, dof: str) -> str:
    """Two-sided tail P(|T| > |t|) of Student's t with integer dof >= 1."""
    def body(tv: str, v: str) -> str:
        def with_theta(theta: str) -> str:
            return _let(f"cos({theta})", lambda c: _let(f"{c} * {c}", lambda c2: _t_value(tv, v, theta, c, c2)))
        return _let(f"atan(try_divide(abs({tv}), sqrt(CAST({v} AS DOUBLE))))", with_theta)
    return _let(f"CAST({t} AS DOUBLE)", lambda tv: _let(f"CAST({dof} AS INT)", lambda v: body(tv, v)))


def _t_value(t: str, v: str, theta: str, c: str, c2: str) -> str:
    acc, j = _v("acc"), _v("j")
    odd_step = f"{acc}.t * {c2} * (2 * {j} - 2) / (2 * {j} - 1)"
    odd_sum = (f"aggregate({_int_seq(2, f'CAST(({v} - 1) / 2 AS INT)')}, named_struct('t', {c}, 's', {c}), "
               f"({acc}, {j}) -> named_struct('t', {odd_step}, 's', {acc}.s + {odd_step}), {acc} -> {acc}.s)")
    a_odd = f"{_f(2.0 / math.pi)} * ({theta} + CASE WHEN {v} >= 3 THEN sin({theta}) * {odd_sum} ELSE 0.0 END)"
    acc2, i = _v("acc"), _v("i")
    even_step = f"{acc2}.t * {c2} * (2 * {i} - 1) / (2 * {i})"
    even_sum = (f"aggregate({_int_seq(1, f'CAST(({v} - 2) / 2 AS INT)')}, named_struct('t', 1.0D, 's', 1.0D), "
                f"({acc2}, {i}) -> named_struct('t', {even_step}, 's', {acc2}.s + {even_step}), {acc2} -> {acc2}.s)")
    a_even = f"sin({theta}) * {even_sum}"
    return (f"CASE WHEN {v} >= 1 AND {t} IS NOT NULL THEN "
            f"greatest(1.0 - CASE WHEN {v} % 2 = 1 THEN {a_odd} ELSE {a_even} END, 0.0) END")


# --------------------------------------------------------------------------- Column API


def erfc(x: str) -> Column:
    """Complementary error function for any real x (NULL stays NULL)."""
    return F.expr(erfc_sql(x))


def norm_cdf(z: str) -> Column:
    """Standard normal distribution function."""
    return F.expr(norm_cdf_sql(z))


def norm_sf_two_sided(z: str) -> Column:
    """Two-sided normal p-value, 2(1 - Phi(|z|)) = erfc(|z| / sqrt 2)."""
    return F.expr(norm_sf_two_sided_sql(z))


def norm_ppf(p: str) -> Column:
    """Standard normal quantile for 0 < p < 1, NULL outside."""
    return F.expr(norm_ppf_sql(p))


def chi2_sf(x: str, dof: str) -> Column:
    """Upper tail of the chi-square distribution with integer dof >= 1."""
    return F.expr(chi2_sf_sql(x, dof))


def t_sf_two_sided(t: str, dof: str) -> Column:
    """Two-sided tail of Student's t with integer dof >= 1."""
    return F.expr(t_sf_two_sided_sql(t, dof))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(f"try_divide(CAST(`{num}` AS DOUBLE), CAST(`{den}` AS DOUBLE))")
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def two_proportion_ztest_sql(k_t: str, n_t: str, k_c: str, n_c: str) -> dict[str, str]:
    """Pooled two-sided z-test of treatment against control, as SQL over count expressions.

    Returns rate_control, rate_treatment, lift, z and p_value. Any value whose formula
    divides by zero (empty arm, zero control rate, pooled rate of 0 or 1) is NULL.
    """
    kt, nt, kc, nc = (f"CAST({x} AS DOUBLE)" for x in (k_t, n_t, k_c, n_c))
    r_t = f"try_divide({kt}, {nt})"
    r_c = f"try_divide({kc}, {nc})"
    z = _let(f"try_divide({kt} + {kc}, {nt} + {nc})", lambda r: (
        f"try_divide({r_t} - {r_c}, sqrt({r} * (1.0 - {r}) * (try_divide(1.0D, {nt}) + try_divide(1.0D, {nc}))))"))
    return {
        "rate_control": r_c,
        "rate_treatment": r_t,
        "lift": f"(try_divide({r_t}, {r_c}) - 1.0)",
        "z": z,
        "p_value": norm_sf_two_sided_sql(z),
    }


def two_proportion_ztest(k_t: str, n_t: str, k_c: str, n_c: str) -> dict[str, Column]:
    """:func:`two_proportion_ztest_sql` as Columns."""
    return {k: F.expr(v) for k, v in two_proportion_ztest_sql(k_t, n_t, k_c, n_c).items()}
