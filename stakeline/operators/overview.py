"""Reporting tables. Each is a projection of the labelled features and needs no further joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from stakeline.operators.as_of import IS_REGISTERED
from stakeline.operators.features import USER_ATTRIBUTES
from stakeline.operators.profile import MEASURES

# Overview columns in output order, mapped to the display headers used by the operations team.
DISPLAY_HEADERS = {
    "as_of_date": "统计日期",
    "user_id": "用户ID",
    "user_name": "用户信息",
    "phone": "手机号",
    "channel_raw": "渠道",
    "vip_level": "VIP等级",
    "distribution_level": "分销等级",
    "account_status_raw": "账户状态",
    "register_time": "注册时间",
    "last_login_time": "最后登录时间",
    "last_bet_day": "最后投注日",
    "last_recharge_day": "最后充值成功日",
    "last_withdraw_day": "最后提现成功日",
    "b_gap": "距最后投注(天)",
    "r_gap": "距最后充值(天)",
    "state_4": "用户状态",
    "lifecycle_tag": "用户周期标签",
    "sub_state": "状态子类",
    "reason_code": "衰减情况",
    "bet_drop": "投注衰减比",
    "rech_drop": "充值衰减比",
    "wd_rate_short": "提现比例短窗",
    "wd_rate_long": "提现比例长窗",
    "funding_type": "资金行为类型",
    "bonus_rate_rech": "彩金/充值比(长窗)",
    "bonus_rate_bet": "彩金/投注比(长窗)",
    "p_short": "盈亏短窗",
    "p_long": "盈亏长窗",
    "profit_reason_tag": "盈亏原因标签",
    "pay_fail_rate_short": "支付失败率短窗",
    "pay_fail_rate_long": "支付失败率长窗",
    "pay_friction_tag": "支付摩擦标签",
    "recharge_amt_success": "当日充值成功金额",
    "recharge_cnt_success": "当日充值成功次数",
    "recharge_cnt_total": "当日充值总次数",
    "recharge_cnt_fail": "当日充值失败次数",
    "withdraw_amt_success": "当日提现成功金额",
    "withdraw_cnt_success": "当日提现成功次数",
    "withdraw_cnt_total": "当日提现总次数",
    "withdraw_cnt_fail": "当日提现失败次数",
    "withdraw_cnt_reject": "当日提现拒绝次数",
    "bet_cnt": "当日投注次数",
    "bet_amt": "当日投注金额",
    "payout": "当日派彩金额",
    "profit": "当日会员盈亏",
    "bonus_cnt": "当日彩金次数",
    "bonus_amt": "当日彩金金额",
    "total_recharge_count": "总充值成功次数",
    "total_recharge_amount": "总充值成功金额",
}
LOAD_TIME_HEADER = {"loaded_at": "入库时间"}

RECHARGE_TOTALS = ("total_recharge_count", "total_recharge_amount")
_NON_STATE_COLUMNS = {
    "as_of_date",
    "user_id",
    *USER_ATTRIBUTES,
    *MEASURES,
    *RECHARGE_TOTALS,
}
STATE_COLUMNS = (
    "user_id",
    "as_of_date",
    *(name for name in DISPLAY_HEADERS if name not in _NON_STATE_COLUMNS),
)


def build_state_table(labelled_features: DataFrame) -> DataFrame:
    """Select the last activity dates, days since last activity, ratios and the seven labels."""
    return labelled_features.selectExpr(*STATE_COLUMNS)


def _overview_column(name: str) -> str:
    if name in MEASURES:
        return (
            f"double(day_{name}) AS {name}"
            if MEASURES[name].amount
            else f"day_{name} AS {name}"
        )
    if name in RECHARGE_TOTALS:
        return (
            f"CASE WHEN last_recharge_attempt_day IS NOT NULL THEN {name} END AS {name}"
        )
    return name


def build_overview_table(labelled_features: DataFrame) -> DataFrame:
    """Build the 49-column overview table.

    Daily measures are null for users inactive that day. Recharge totals are null for users with no deposit attempts.
    """
    return labelled_features.selectExpr(*map(_overview_column, DISPLAY_HEADERS))


def build_snapshot(overview: DataFrame) -> DataFrame:
    """Build a history snapshot of the users registered by the overview's as-of date, with a load timestamp."""
    return overview.filter(IS_REGISTERED).withColumn("loaded_at", current_timestamp())


def with_plain_headers(overview: DataFrame) -> DataFrame:
    """Restore the internal column names, reversing :func:`with_display_headers`."""
    return overview.withColumnsRenamed(
        {header: name for name, header in (DISPLAY_HEADERS | LOAD_TIME_HEADER).items()}
    )


def with_display_headers(overview: DataFrame) -> DataFrame:
    """Rename the columns of an overview or snapshot to their Chinese display headers."""
    return overview.withColumnsRenamed(DISPLAY_HEADERS | LOAD_TIME_HEADER)
