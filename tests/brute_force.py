"""Brute-force NumPy and pandas reference implementations of computations that cannot be expressed in SQL."""

import math
import re
from collections.abc import Sequence
from functools import cache
from itertools import combinations, product
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.support import run_definition_as_pandas
from vitalspark.study import ATTENTION_SCORES, HRV_METRICS, SCORES

SEGMENT_KEYS = ["id", "session", "marker"]
MEASURES = ["rmssd", "meanhr"]
BAND_COLUMNS = ["lf_abs", "hf_abs", "hf_percent"]
TEST_RESULT_COLUMNS = [
    "term",
    "estimate",
    "std_error",
    "statistic",
    "p_value",
    "ci_low",
    "ci_high",
]


def interpolate_spline(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> np.ndarray:
    """Evaluate the natural cubic spline at ``x_new``, solving a dense linear system for the knot slopes."""
    width = np.diff(x)
    secant = np.diff(y) / np.diff(x)
    matrix = np.zeros((len(x), len(x)))
    rhs = np.zeros(len(x))
    for piece in range(len(width)):
        matrix[piece : piece + 2, piece : piece + 2] += (
            np.array([[2, 1], [1, 2]]) / width[piece]
        )
        rhs[piece : piece + 2] += 3 * secant[piece] / width[piece]
    slope = np.linalg.solve(matrix, rhs)
    i = np.clip(np.searchsorted(x, x_new) - 1, 0, len(width) - 1)
    t = (x_new - x[i]) / width[i]
    correction = (1 - t) * (slope[i] - secant[i]) - t * (slope[i + 1] - secant[i])
    return (1 - t) * y[i] + t * y[i + 1] + width[i] * t * (1 - t) * correction


def _resample_ibi(ibi: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    ibi = ibi[ibi > 0].to_numpy()
    if len(ibi) < 2:
        return np.array([]), np.array([])
    beat_times = np.cumsum(ibi)
    grid = beat_times[0] + 250 * np.arange((beat_times[-1] - beat_times[0]) // 250 + 1)
    return grid, interpolate_spline(beat_times, ibi, grid)


def _compute_hrv_metrics(ibi: pd.Series) -> dict[str, float]:
    values = _resample_ibi(ibi)[1]
    windows = [values[start : start + 120] for start in range(0, len(values) - 119, 60)]
    spectra = [
        2
        * abs(np.fft.rfft((window - window.mean()) * np.hanning(121)[:-1])) ** 2
        / 5400
        for window in windows
    ]
    power = np.mean(spectra, axis=0) if spectra else np.full(13, np.nan)
    return {
        "n_beats": ibi.count(),
        "rmssd": math.sqrt((ibi.diff() ** 2).mean()),
        "meanhr": 60_000 / ibi.mean() if ibi.mean() else np.nan,
        "sdnn": ibi.std(),
        "recordingtime_s": ibi.sum(min_count=1) / 1000,
        "n_windows": len(windows),
        "lf_abs": power[2:5].sum(),
        "hf_abs": power[5:13].sum(),
        "hf_percent": (
            100 * power[5:13].sum() / power[1:13].sum()
            if power[1:13].sum() >= 1e-9
            else np.nan
        ),
    }


def _group_by_segment(beats: pd.DataFrame) -> list[tuple[dict, pd.DataFrame]]:
    return [
        (dict(zip(SEGMENT_KEYS, key, strict=True)), rows)
        for key, rows in beats.sort_values("seq").groupby(SEGMENT_KEYS)
    ]


def _repaired(rows: pd.DataFrame) -> pd.DataFrame:
    ibi = rows["ibi"]
    seq = rows["seq"].to_numpy(float)
    quartile_deviation = (ibi.diff().quantile(0.75) - ibi.diff().quantile(0.25)) / 2
    threshold = (
        3.32 * quartile_deviation + (ibi.median() - 2.9 * quartile_deviation) / 3
    ) / 2
    is_artifact = (
        (abs(ibi - ibi.median()) > threshold)
        & ((abs(ibi.diff()) > threshold) | (abs(ibi.diff(-1)) > threshold))
    ).to_numpy()
    x = seq[~is_artifact]
    y = ibi[~is_artifact].to_numpy()
    interpolated = (
        interpolate_spline(x, y, seq.clip(x[0], x[-1]))
        if len(x) > 1
        else y[0] if len(x) else np.nan
    )
    return rows.assign(
        is_artifact=is_artifact, ibi_repaired=np.where(is_artifact, interpolated, ibi)
    )


def _zscores(values: pd.Series) -> pd.Series:
    return (values - values.mean()) / values.std()


def _summarize_repaired_beats(beats: pd.DataFrame) -> pd.DataFrame:
    repaired = [
        (key, _repaired(rows))
        for key, rows in _group_by_segment(beats)
        if len(rows) >= 30
    ]
    summary = pd.DataFrame(
        {
            **key,
            "marker_name": rows["marker_name"].iloc[0],
            "n_repaired": rows["is_artifact"].sum(),
        }
        | _compute_hrv_metrics(rows["ibi_repaired"])
        for key, rows in repaired
    )
    return summary.loc[
        abs(_zscores(summary["rmssd"])) < 3,
        [*SEGMENT_KEYS, "marker_name", "n_beats", "n_repaired", *HRV_METRICS],
    ]


def repair_beat_artifacts(data_dir: str) -> pd.DataFrame:
    repaired = pd.concat(
        _repaired(rows)
        for _, rows in _group_by_segment(
            run_definition_as_pandas("split_beats_by_marker", data_dir)
        )
    )
    return repaired[
        ["id", "session", "seq", "marker", "ibi", "is_artifact", "ibi_repaired"]
    ]


def group_cost(intervals: Sequence[float], n_new: int, median: float) -> float:
    return n_new * (sum(intervals) / n_new / median - 1) ** 2 + 0.05 * (
        len(intervals) + n_new - 2
    )


def find_optimal_groups(ibi: list[float]) -> list[tuple[int, int, int]]:
    """Return (start, old size, new size) per group of the minimum-cost partition, using backward dynamic programming."""
    median = np.median(ibi)
    best = {len(ibi): (0.0, [])}
    for start in reversed(range(len(ibi))):
        sizes = [
            (n_old, n_new)
            for n_old, n_new in product([1, 2, 3], repeat=2)
            if start + n_old in best
        ]
        costs = [
            group_cost(ibi[start : start + n_old], n_new, median)
            + best[start + n_old][0]
            for n_old, n_new in sizes
        ]
        n_old, n_new = next(
            size
            for size, cost in zip(sizes, costs, strict=True)
            if cost <= min(costs) + 1e-9
        )
        best[start] = min(costs), [(start, n_old, n_new), *best[start + n_old][1]]
    return best[0][1]


def realign_beats(data_dir: str) -> pd.DataFrame:
    records = []
    for key, rows in _group_by_segment(
        run_definition_as_pandas("split_beats_by_marker", data_dir).query("ibi > 0")
    ):
        ibi, seq = rows["ibi"].tolist(), rows["seq"].tolist()
        for beat_no, (start, n_old, n_new) in enumerate(
            group for group in find_optimal_groups(ibi) for _ in range(group[2])
        ):
            action = (
                "split"
                if n_new > n_old
                else "merged" if n_new < n_old else "kept" if n_new == 1 else "retimed"
            )
            seq_bounds = seq[start], seq[start + n_old - 1]
            records.append(
                (
                    *key.values(),
                    beat_no,
                    sum(ibi[start : start + n_old]) / n_new,
                    *seq_bounds,
                    action,
                )
            )
    return pd.DataFrame(
        records,
        columns=[*SEGMENT_KEYS, "beat_no", "ibi", "first_seq", "last_seq", "action"],
    )


def repaired_hrv_summary(data_dir: str) -> pd.DataFrame:
    return _summarize_repaired_beats(
        run_definition_as_pandas("split_beats_by_marker", data_dir)
    )


def pulse_to_hrv(data_dir: str) -> pd.DataFrame:
    beats = run_definition_as_pandas("peaks_to_intervals", data_dir).sort_values("seq")
    beats["time"] = np.rint(
        beats.groupby(["id", "session"])["ibi"].cumsum() / 1000
    ).astype("int32")
    timeline = run_definition_as_pandas("marker_timeline", data_dir).sort_values("time")
    beats = pd.merge_asof(
        beats.sort_values("time"), timeline, on="time", by=["id", "session"]
    ).dropna()
    task_beats = beats[beats["marker_name"].str.contains("start")]
    return _summarize_repaired_beats(
        task_beats.assign(marker_name=task_beats["task"])
    ).drop(columns="n_repaired")


def artifact_rates(data_dir: str) -> pd.DataFrame:
    beats = repair_beat_artifacts(data_dir)
    beats[["ibi", "ibi_repaired"]] = (
        beats.groupby(SEGMENT_KEYS)[["ibi", "ibi_repaired"]].diff() ** 2
    )
    return beats.groupby(["id", "session"], as_index=False).agg(
        n_segments=("marker", "nunique"),
        n_beats=("seq", "size"),
        n_artifacts=("is_artifact", "sum"),
        artifact_share=("is_artifact", "mean"),
        rmssd_raw=("ibi", lambda squared_diffs: squared_diffs.mean() ** 0.5),
        rmssd_repaired=(
            "ibi_repaired",
            lambda squared_diffs: squared_diffs.mean() ** 0.5,
        ),
    )


def resample_beats(data_dir: str) -> pd.DataFrame:
    resampled = (
        (key, *_resample_ibi(rows["ibi"]))
        for key, rows in _group_by_segment(
            run_definition_as_pandas("convert_filter_segments", data_dir)
        )
    )
    return pd.DataFrame(
        {**key, "point": point, "time": grid[point] / 1000, "ibi": ibi[point]}
        for key, grid, ibi in resampled
        for point in range(len(grid))
    )


def _compute_corrected_metrics(data_dir: str) -> list[dict]:
    return [
        key | _compute_hrv_metrics(rows["ibi"])
        for key, rows in _group_by_segment(
            run_definition_as_pandas("convert_filter_segments", data_dir)
        )
    ]


def hrv_frequency_domain(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(_compute_corrected_metrics(data_dir))[
        [*SEGMENT_KEYS, "n_windows", *BAND_COLUMNS]
    ]


def write_hrv_reports(data_dir: str) -> pd.DataFrame:
    lines = [
        (
            "{id}_{session}_{marker}_hrvResults.txt".format(**segment),
            seq,
            metric,
            segment[metric],
        )
        for segment in _compute_corrected_metrics(data_dir)
        for seq, metric in enumerate(HRV_METRICS)
    ]
    return pd.DataFrame(lines, columns=["file_name", "seq", "variable", "value"])


def t_tail(t: float, dof: int) -> float:
    """Return the two-sided p-value by integrating the t density over the angle ``atan(t / sqrt(dof))``."""
    nodes, weights = np.polynomial.legendre.leggauss(100)
    angle = math.atan(abs(t) / math.sqrt(dof))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 1 - scale * angle * float(
        weights @ np.cos(angle * (nodes + 1) / 2) ** (dof - 1)
    )


def f_tail(f: float, df_effect: int, df_error: float) -> float:
    """Return the upper-tail p-value by integrating the F density over the angle ``atan(sqrt(f * df_effect / df_error))``."""
    nodes, weights = np.polynomial.legendre.leggauss(100)
    angle = math.atan(math.sqrt(f * df_effect / df_error))
    scale = math.exp(
        math.lgamma((df_effect + df_error) / 2)
        - math.lgamma(df_effect / 2)
        - math.lgamma(df_error / 2)
    )
    theta = angle * (nodes + 1) / 2
    return 1 - scale * angle * float(
        weights @ (np.sin(theta) ** (df_effect - 1) * np.cos(theta) ** (df_error - 1))
    )


def t_critical_value(dof: int) -> float:
    """Find the two-sided 5% critical value of the t distribution by bisection."""
    low, high = 1.9, 13.0
    while high - low > 1e-13:
        middle = (low + high) / 2
        low, high = (middle, high) if t_tail(middle, dof) > 0.05 else (low, middle)
    return low


def _correlation_test(x: pd.Series, y: pd.Series) -> dict[str, float]:
    is_complete = x.notna() & y.notna()
    n = is_complete.sum()
    r = (
        x.corr(y)
        if min(x[is_complete].nunique(), y[is_complete].nunique()) > 1
        else np.nan
    )
    if n < 4 or not 1 - abs(r) > 1e-12:
        return {"n": n, "r": r} | dict.fromkeys(
            ["df", "t", "p_value", "ci_low", "ci_high"], np.nan
        )
    t = r * math.sqrt((n - 2) / (1 - r * r))
    low, high = np.tanh(
        math.atanh(r) + np.array([-1, 1]) * 1.959963985 / math.sqrt(n - 3)
    )
    return {
        "n": n,
        "r": r,
        "df": n - 2,
        "t": t,
        "p_value": t_tail(t, n - 2),
        "ci_low": low,
        "ci_high": high,
    }


def _add_fdr_correction(tests: list[dict]) -> pd.DataFrame:
    table = pd.DataFrame(tests)
    scaled = (
        table["p_value"]
        * table["p_value"].count()
        / table["p_value"].rank(method="max")
    )
    return table.assign(
        p_adjusted=[
            scaled[table["p_value"] >= p].clip(upper=1).min() for p in table["p_value"]
        ]
    )


def _load_baseline(data_dir: str) -> pd.DataFrame:
    return (
        run_definition_as_pandas("analysis_table", data_dir)
        .query("task == 'AAP' and trial == 1")
        .set_index("id")
        .sort_index()
    )


def baseline_correlation_tests(data_dir: str) -> pd.DataFrame:
    ranks = _load_baseline(data_dir)[
        ["trauma_sum", *ATTENTION_SCORES, *MEASURES]
    ].rank()
    pairs = combinations(ranks.columns, 2)
    return _add_fdr_correction(
        [
            {"variable_x": x, "variable_y": y} | _correlation_test(ranks[x], ranks[y])
            for x, y in pairs
        ]
    )


def screen_trial_correlations(data_dir: str) -> pd.DataFrame:
    trials = run_definition_as_pandas("analysis_table", data_dir).groupby(
        ["task", "trial"]
    )
    tests = [
        {"task": task, "trial": trial, "measure": measure, "score": score}
        | _correlation_test(rows[measure], rows[score])
        for ((task, trial), rows), measure, score in product(trials, MEASURES, SCORES)
    ]
    return _add_fdr_correction(tests).drop(columns=["df", "t", "ci_low", "ci_high"])


def trauma_trend(data_dir: str) -> pd.DataFrame:
    tasks = run_definition_as_pandas("subject_task_means", data_dir).groupby("task")
    lines = []
    for (task, rows), measure in product(tasks, ["avg_rmssd", "avg_hr"]):
        x, y = rows[["trauma_sum", measure]].dropna().to_numpy().T
        (slope, intercept), covariance = np.polyfit(x, y, 1, cov=True)
        grid = np.linspace(x.min(), x.max(), 80)
        fitted = intercept + slope * grid
        design = np.vander(grid, 2)
        margin = t_critical_value(len(x) - 2) * np.sqrt(
            np.diag(design @ covariance @ design.T)
        )
        line = {
            "task": task,
            "measure": measure,
            "point": range(80),
            "n": len(x),
            "intercept": intercept,
            "slope": slope,
        }
        band = {
            "trauma_sum": grid,
            "fitted": fitted,
            "ci_low": fitted - margin,
            "ci_high": fitted + margin,
        }
        lines.append(pd.DataFrame(line | band))
    return pd.concat(lines)


def _tests(
    terms: Sequence[str],
    estimate: np.ndarray,
    covariance: np.ndarray,
    dof: int | None = None,
) -> pd.DataFrame:
    std_error = np.sqrt(np.diag(covariance))
    p_values = [
        t_tail(t, dof) if dof else 2 * NormalDist().cdf(-abs(t))
        for t in estimate / std_error
    ]
    margin = std_error * (t_critical_value(dof) if dof else 1.959964)
    columns = [
        terms,
        estimate,
        std_error,
        estimate / std_error,
        p_values,
        estimate - margin,
        estimate + margin,
    ]
    return pd.DataFrame(dict(zip(TEST_RESULT_COLUMNS, columns, strict=True)))


class _ModerationModel:
    terms = ["intercept", "heart", "fac1", "heart:fac1"]

    def __init__(self, data_dir: str, measure: str) -> None:
        rows = (
            _load_baseline(data_dir)[["orienting", measure, "fac1"]]
            .apply(_zscores)
            .dropna()
        )
        self.ids, (self.y, heart, trauma) = rows.index, rows.to_numpy().T
        self.x = np.column_stack([np.ones(len(rows)), heart, trauma, heart * trauma])
        self.solver = np.linalg.pinv(self.x)
        self.dof = len(rows) - 4
        self.estimate, self.leverage = self.solver @ self.y, np.diag(
            self.x @ self.solver
        )
        self.residual = self.y - self.x @ self.estimate
        self.variance, self.r2 = (
            self.residual @ self.residual / self.dof,
            1 - self.residual.var() / self.y.var(),
        )

    def tests(self, row_variance: np.ndarray | float) -> pd.DataFrame:
        return _tests(
            self.terms,
            self.estimate,
            self.solver * row_variance @ self.solver.T,
            self.dof,
        )


def _concat_with_keys(tables: dict, names: list[str]) -> pd.DataFrame:
    return pd.concat(tables, names=names).reset_index(names)


def moderated_regression(data_dir: str) -> pd.DataFrame:
    def summarize_fit(fit: _ModerationModel) -> pd.DataFrame:
        n = len(fit.y)
        return fit.tests(fit.variance).assign(
            n=n, r2=fit.r2, adj_r2=1 - (1 - fit.r2) * (n - 1) / fit.dof
        )

    return _concat_with_keys(
        {
            measure: summarize_fit(_ModerationModel(data_dir, measure))
            for measure in MEASURES
        },
        ["measure"],
    )


def moderated_regression_robust(data_dir: str) -> pd.DataFrame:
    fits = {measure: _ModerationModel(data_dir, measure) for measure in MEASURES}
    return _concat_with_keys(
        {
            m: fit.tests((fit.residual / (1 - fit.leverage)) ** 2)
            for m, fit in fits.items()
        },
        ["measure"],
    )


def regression_diagnostics(data_dir: str) -> pd.DataFrame:
    fit = _ModerationModel(data_dir, "meanhr")
    studentised = pd.Series(fit.residual / np.sqrt(fit.variance * (1 - fit.leverage)))
    refits = [
        np.linalg.pinv(np.delete(fit.x, row, 0)) @ np.delete(fit.y, row)
        for row in range(len(fit.y))
    ]
    columns = {
        "id": fit.ids,
        "fitted": fit.y - fit.residual,
        "residual": fit.residual,
        "leverage": fit.leverage,
        "std_residual": studentised,
        "cooks_distance": [
            np.sum((fit.x @ (fit.estimate - refit)) ** 2) / 4 / fit.variance
            for refit in refits
        ],
        "normal_quantile": ((studentised.rank(method="first") - 0.5) / len(fit.y)).map(
            NormalDist().inv_cdf
        ),
    }
    return pd.DataFrame(columns)


def fit_loess(x: np.ndarray, y: np.ndarray) -> pd.DataFrame:
    """Fit a quadratic LOESS curve at 80 grid points, using tricube weights and a span of 0.75."""
    curve = []
    for point, x0 in enumerate(np.linspace(x.min(), x.max(), 80)):
        bandwidth = np.sort(abs(x - x0))[3 * len(x) // 4 - 1]
        weights = (1 - (abs(x - x0) / bandwidth) ** 3).clip(0) ** 3
        is_full_rank = len(set(x[weights > 1e-9])) > 2
        curve.append(
            (
                point,
                x0,
                bandwidth,
                np.polyfit(x - x0, y, 2, w=weights**0.5)[-1] if is_full_rank else None,
            )
        )
    return pd.DataFrame(curve, columns=["point", "x", "bandwidth", "smooth"])


def residual_smooth_curves(data_dir: str) -> pd.DataFrame:
    fitted, residual, std_residual = (
        regression_diagnostics(data_dir)[["fitted", "residual", "std_residual"]]
        .to_numpy()
        .T
    )
    curves = {
        "linearity": fit_loess(fitted, residual),
        "spread": fit_loess(fitted, abs(std_residual) ** 0.5),
    }
    return _concat_with_keys(curves, ["curve"])


def regression_collinearity(data_dir: str) -> pd.DataFrame:
    fit = _ModerationModel(data_dir, "meanhr")
    vif = np.diag(np.linalg.inv(np.corrcoef(fit.x[:, 1:].T)))
    return pd.DataFrame(
        {
            "term": fit.terms[1:],
            "r2_others": 1 - 1 / vif,
            "vif": vif,
            "se_factor": np.sqrt(vif),
        }
    )


class DenseMixedFit:
    """Linear mixed model fitted by REML, using multiplicative updates on the dense covariance matrix."""

    def __init__(
        self, y: pd.Series, design: pd.DataFrame, *groupings: pd.Series
    ) -> None:
        design, self.terms = design.astype(float), []
        for term in design:
            if np.linalg.matrix_rank(design[[*self.terms, term]].to_numpy()) > len(
                self.terms
            ):
                self.terms.append(term)
        x, y = design[self.terms].to_numpy(), y.to_numpy()
        kernels = [
            np.equal.outer(g.to_numpy(), g.to_numpy()).astype(float) for g in groupings
        ] + [np.eye(len(y))]
        self.variances = np.full(len(kernels), y.var())
        max_change = math.inf
        while max_change > 1e-10 * y.var():
            precision = np.linalg.inv(np.tensordot(self.variances, kernels, 1))
            self.covariance = np.linalg.inv(x.T @ precision @ x)
            projection = precision - precision @ x @ self.covariance @ (x.T @ precision)
            updated = self.variances * [
                (projection @ y) @ k @ (projection @ y) / np.sum(projection * k)
                for k in kernels
            ]
            self.variances, max_change = updated, abs(updated - self.variances).max()
        self.estimate = self.covariance @ x.T @ precision @ y
        self.design, self.predicted = design, x @ self.estimate
        self.kernels, self.project, self.y, self.solver = (
            kernels,
            projection,
            y,
            self.covariance @ x.T @ precision,
        )
        self.residuals = pd.Series(y - self.predicted).groupby(groupings[0].to_numpy())

    def tests(self) -> pd.DataFrame:
        return _tests(self.terms, self.estimate, self.covariance)

    def degrees_of_freedom(self, contrasts: np.ndarray) -> np.ndarray:
        """Return Satterthwaite degrees of freedom, using analytic derivatives with respect to the variances.

        Near-zero variance components are excluded because the iteration approaches zero only asymptotically.
        """
        kernels = [
            k
            for k, variance in zip(self.kernels, self.variances)
            if variance > 1e-6 * self.variances[-1]
        ]
        projected_kernels = [self.project @ kernel for kernel in kernels]
        projected_y = self.project @ self.y
        information = [
            [
                self.y @ a @ b @ projected_y - np.sum(a * b.T) / 2
                for a in projected_kernels
            ]
            for b in projected_kernels
        ]
        solver = contrasts @ self.solver
        variances = np.diag(contrasts @ self.covariance @ contrasts.T)
        gradients = np.array(
            [np.diag(solver @ kernel @ solver.T) for kernel in kernels]
        )
        return (
            2
            * variances**2
            / np.diag(gradients.T @ np.linalg.solve(information, gradients))
        )

    def small_sample_tests(self, rows: pd.DataFrame | None = None) -> pd.DataFrame:
        """Run Satterthwaite t-tests on the labelled contrasts in ``rows``, or on the coefficients by default."""
        rows = (
            pd.DataFrame(np.eye(len(self.terms)), self.terms, self.terms)
            if rows is None
            else rows
        )
        contrasts = rows[self.terms].to_numpy()
        dofs = self.degrees_of_freedom(contrasts)
        variances = np.diag(contrasts @ self.covariance @ contrasts.T)
        contrast_stats = zip(
            rows.index,
            (contrasts @ self.estimate)[:, None],
            variances[:, None, None],
            dofs,
        )
        tests = pd.concat(_tests([term], *stats) for term, *stats in contrast_stats)
        return tests.assign(df=dofs)[
            [*TEST_RESULT_COLUMNS[:4], "df", *TEST_RESULT_COLUMNS[4:]]
        ]

    def term_tests(self) -> pd.DataFrame:
        """Run a Type II F-test per effect, using the difference between projections with and without its columns."""
        effects = [
            re.sub(r"=[^:]*|_\d+$", "", column).replace("label", "marker_name")
            for column in self.design
        ]
        tests = []
        for effect in dict.fromkeys(effects[1:]):
            reduced_mask = np.array(
                [
                    not set(effect.split(":")) <= set(other.split(":"))
                    for other in effects
                ]
            )
            reduced, full = (
                self.design.loc[:, mask].to_numpy()
                for mask in (reduced_mask, reduced_mask | np.equal(effects, effect))
            )
            projection_diff = full @ np.linalg.pinv(
                full, 1e-10
            ) - reduced @ np.linalg.pinv(reduced, 1e-10)
            if rank := round(np.trace(projection_diff)):
                hypothesis = np.linalg.svd(
                    projection_diff @ self.design[self.terms].to_numpy()
                ).Vh[:rank]
                values = hypothesis @ self.estimate
                covariance = hypothesis @ self.covariance @ hypothesis.T
                f = values @ np.linalg.solve(covariance, values) / rank
                dofs = self.degrees_of_freedom(
                    np.linalg.eigh(covariance).eigenvectors.T @ hypothesis
                )
                expected = (dofs / (dofs - 2)).sum()
                dof = 2 * expected / (expected - rank) if min(dofs) > 2 else min(dofs)
                tests.append(
                    (
                        effect,
                        rank,
                        dof,
                        f,
                        f_tail(f, rank, dof),
                        1 / (1 + dof / (rank * f)),
                    )
                )
        return pd.DataFrame(
            tests,
            columns="effect df_effect df_error statistic p_value partial_eta_squared".split(),
        )


def _dummy_encode(levels: pd.Series, template: str) -> dict[str, pd.Series]:
    return {
        template.format(level): levels == level for level in sorted(set(levels))[1:]
    }


@cache
def _fit_trial_models(data_dir: str) -> dict[tuple, DenseMixedFit]:
    fits = {}
    for measure, (task, trials) in product(
        MEASURES, run_definition_as_pandas("analysis_table", data_dir).groupby("task")
    ):
        rows = trials.dropna(subset=[measure, "sex", "age"])
        design = {
            "intercept": 1,
            **_dummy_encode(rows["trial"], "trial_{}"),
            "sex_male": rows["sex"] == "male",
            "age": rows["age"],
        }
        fits[measure, task] = DenseMixedFit(
            rows[measure], pd.DataFrame(design).set_index(rows["trial"]), rows["id"]
        )
    return fits


@cache
def _fit_trauma_models(data_dir: str) -> dict[str, DenseMixedFit]:
    table = run_definition_as_pandas("analysis_table", data_dir)
    fits = {}
    for measure in MEASURES:
        rows = table.assign(z=_zscores(table["trauma_sum"])).dropna(
            subset=[measure, "z", "sex", "age"]
        )
        is_puzzle = rows["task"] == "PUZZLE"
        design = {
            "intercept": 1,
            "task_puzzle": is_puzzle,
            "trauma_z": rows["z"],
            "sex_male": rows["sex"] == "male",
        }
        design |= {"age": rows["age"], "task_puzzle:trauma_z": is_puzzle * rows["z"]}
        fits[measure] = DenseMixedFit(
            rows[measure], pd.DataFrame(design), rows["id"], rows["trial"]
        )
    return fits


@cache
def _fit_label_model(data_dir: str) -> DenseMixedFit:
    subjects = run_definition_as_pandas("analysed_segments", data_dir).query(
        "id.str.endswith('S')"
    )
    rows = subjects.assign(z=_zscores(subjects["rmssd"])).dropna(subset=["marker_name"])
    labels = _dummy_encode(rows["marker_name"], "label={}")
    sessions = _dummy_encode(rows["session"], "session={}")
    interactions = {
        f"{label}:{session}": labels[label] & sessions[session]
        for session, label in product(sessions, labels)
    }
    cells = "label=" + rows["marker_name"] + ":session=" + rows["session"]
    design = pd.DataFrame(
        {"intercept": 1, **labels, **sessions, **interactions}
    ).set_index(cells)
    return DenseMixedFit(rows["z"], design, rows["id"])


def mixed_trial_effects(data_dir: str) -> pd.DataFrame:
    return _concat_with_keys(
        {key: fit.tests() for key, fit in _fit_trial_models(data_dir).items()},
        ["measure", "task"],
    )


def mixed_task_trauma(data_dir: str) -> pd.DataFrame:
    return _concat_with_keys(
        {measure: fit.tests() for measure, fit in _fit_trauma_models(data_dir).items()},
        ["measure"],
    )


def mixed_label_session(data_dir: str) -> pd.DataFrame:
    return _fit_label_model(data_dir).tests()


def participant_intercepts(data_dir: str) -> pd.DataFrame:
    def compute_random_intercepts(fit: DenseMixedFit) -> pd.DataFrame:
        participants = fit.residuals.agg(
            n_trials="size", mean_residual="mean"
        ).reset_index(names="id")
        scaled_variance = participants["n_trials"] * fit.variances[0]
        return participants.assign(
            intercept=participants["mean_residual"]
            * scaled_variance
            / (scaled_variance + fit.variances[1])
        )

    return _concat_with_keys(
        {
            key: compute_random_intercepts(fit)
            for key, fit in _fit_trial_models(data_dir).items()
        },
        ["measure", "task"],
    )


def _fit_mixed_models(data_dir: str) -> dict[tuple, DenseMixedFit]:
    fits = {
        ("mixed_trial_effects", *key): fit
        for key, fit in _fit_trial_models(data_dir).items()
    }
    fits |= {
        ("mixed_task_trauma", measure, "ALL"): fit
        for measure, fit in _fit_trauma_models(data_dir).items()
    }
    return fits | {("mixed_label_session", "rmssd", "ALL"): _fit_label_model(data_dir)}


def mixed_satterthwaite_tests(data_dir: str) -> pd.DataFrame:
    tests = {
        key: fit.small_sample_tests()
        for key, fit in _fit_mixed_models(data_dir).items()
    }
    return _concat_with_keys(tests, ["model", "measure", "task"])


def mixed_term_tests(data_dir: str) -> pd.DataFrame:
    return _concat_with_keys(
        {key: fit.term_tests() for key, fit in _fit_mixed_models(data_dir).items()},
        ["model", "measure", "task"],
    )


def _get_trial_effects(fit: DenseMixedFit) -> pd.DataFrame:
    rows = (
        fit.design.groupby(level=0)
        .first()
        .assign(**fit.design[["sex_male", "age"]].mean())
    )
    return rows.rename(index="trial_{}".format)


def mixed_marginal_means(data_dir: str) -> pd.DataFrame:
    trial_fits = _fit_trial_models(data_dir)
    label_fit = _fit_label_model(data_dir)
    means = {
        ("mixed_trial_effects", *key): fit.small_sample_tests(_get_trial_effects(fit))
        for key, fit in trial_fits.items()
    }
    means["mixed_label_session", "rmssd", "ALL"] = label_fit.small_sample_tests(
        label_fit.design.groupby(level=0).first()
    )
    return _concat_with_keys(means, ["model", "measure", "task"]).drop(
        columns=["statistic", "p_value"]
    )


def trial_contrasts(data_dir: str) -> pd.DataFrame:
    def run_pairwise_tests(fit: DenseMixedFit) -> pd.DataFrame:
        rows = _get_trial_effects(fit)
        contrasts = {
            f"{b} - {a}": rows.loc[b] - rows.loc[a]
            for a, b in combinations(rows.index, 2)
        }
        tests = fit.small_sample_tests(pd.DataFrame(contrasts).T)
        p = tests["p_value"].to_numpy()
        return tests.assign(
            p_adjusted=[
                min(1, max(p_j * (p >= p_j).sum() for p_j in p[p <= p_i])) for p_i in p
            ]
        )

    return _concat_with_keys(
        {
            key: run_pairwise_tests(fit)
            for key, fit in _fit_trial_models(data_dir).items()
        },
        ["measure", "task"],
    )


def pair_variance_components(data_dir: str) -> pd.DataFrame:
    records = []
    for measure in MEASURES:
        rows = run_definition_as_pandas("hrv_from_reports", data_dir).dropna(
            subset=[measure, "marker_name"]
        )
        pair = rows["id"].str[:-1]
        task = rows["session"] + "/" + rows["marker_name"]
        groupings = pair, rows["id"], pair + "/" + task
        fit = DenseMixedFit(rows[measure], pd.get_dummies(task), *groupings)
        records.append(
            (
                measure,
                len(rows),
                *(grouping.nunique() for grouping in groupings),
                *fit.variances,
            )
        )
    names = "measure n_rows n_pairs n_ids n_occasions var_pair var_id var_occasion var_residual"
    return pd.DataFrame(records, columns=names.split())


def model_coefficients(data_dir: str) -> pd.DataFrame:
    mixed = _concat_with_keys(
        {key: fit.tests() for key, fit in _fit_mixed_models(data_dir).items()},
        ["model", "measure", "task"],
    )
    linear = moderated_regression(data_dir).assign(
        model="moderated_regression", task="AAP"
    )
    return pd.concat([mixed, linear[mixed.columns]])


def model_comparison(data_dir: str) -> pd.DataFrame:
    rows = []
    for key, fit in _fit_mixed_models(data_dir).items():
        (var_id, *var_trial, var_residual), var_fixed = (
            fit.variances,
            fit.predicted.var(ddof=1),
        )
        var_random = var_id + sum(var_trial)
        var_total = var_fixed + fit.variances.sum()
        variance_ratios = (
            var_random / (var_random + var_residual),
            var_fixed / var_total,
            (var_fixed + var_random) / var_total,
        )
        rows.append(
            (
                *key,
                len(fit.predicted),
                fit.residuals.ngroups,
                var_id,
                *(var_trial or [None]),
                var_residual,
                *variance_ratios,
            )
        )
    for measure in MEASURES:
        fit = _ModerationModel(data_dir, measure)
        sample_sizes = len(fit.y), len(fit.y)
        rows.append(
            (
                "moderated_regression",
                measure,
                "AAP",
                *sample_sizes,
                None,
                None,
                fit.variance,
                None,
                fit.r2,
                None,
            )
        )
    names = "model measure task n_rows n_ids var_id var_trial var_residual icc r2_marginal r2_conditional"
    return pd.DataFrame(rows, columns=names.split())
