"""Layouts of the platform's five CSV exports: columns in file order, deduplication keys and business date columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A CSV column: its internal name, its header in the file and the type that staging parses it as."""

    name: str
    header: str
    kind: str = "text"


@dataclass(frozen=True)
class Source:
    """The definition of one export type.

    ``day_field`` determines a record's business date. Records with the same ``key`` are versions of one record, ordered
    by the first non-null column in ``version_times`` and then by ingestion time.
    """

    name: str
    hint: str
    day_field: str
    key: tuple[str, ...]
    version_times: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def record_id(self) -> str:
        """The ID column required for a record to be valid. Bonus claims have no key, so they use ``user_id``."""
        return self.key[0] if self.key else "user_id"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def cold_table(self) -> str:
        return f"cold_raw_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantined_raw_{self.name}"

    @property
    def staged_table(self) -> str:
        return f"stage_{self.name}"

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"


# The headers below match the platform's exports in both name and order.
USER = Source(
    name="user",
    hint="用户",
    day_field="register_time",
    key=("user_id",),
    version_times=("last_login_time", "register_time"),
    fields=(
        Field("user_id", "ID", "id"),
        Field("user_name", "用户信息"),
        Field("phone", "手机号"),
        Field("bank_card", "银行卡号"),
        Field("parent_user_id", "上级ID", "id"),
        Field("vip_level", "VIP等级", "level"),
        Field("distribution_level", "分销等级", "level"),
        Field("channel_raw", "渠道"),
        Field("register_time", "注册时间", "time"),
        Field("register_ip", "注册IP"),
        Field("last_login_time", "最后登录时间", "time"),
        Field("first_recharge_time", "首充时间", "time"),
        Field("turnover_amt_raw", "累计流水", "amount"),
        Field("lifetime_recharge_amt_raw", "累计充值", "amount"),
        Field("lifetime_withdraw_amt_raw", "累计提现", "amount"),
        Field("cash_balance_raw", "Cash余额", "amount"),
        Field("jcoin_balance_raw", "JCoin余额", "amount"),
        Field("account_status_raw", "账户状态"),
    ),
)

RECHARGE = Source(
    name="recharge",
    hint="充值",
    day_field="created_time",
    key=("order_id",),
    version_times=("pay_time", "created_time"),
    fields=(
        Field("user_id", "用户ID", "id"),
        Field("channel_source", "渠道来源"),
        Field("user_nickname", "用户昵称"),
        Field("user_lifetime_recharge", "用户累充", "amount"),
        Field("user_lifetime_withdraw", "用户累提", "amount"),
        Field("phone", "手机号"),
        Field("created_time", "创建时间", "time"),
        Field("order_id", "订单号", "order_id"),
        Field("third_order_id", "三方订单号", "order_id"),
        Field("gain_amt_raw", "用户获得金额", "amount"),
        Field("pay_amt_raw", "实际支付金额", "amount"),
        Field("gift_amt_raw", "赠送金额", "amount"),
        Field("pay_method", "支付方式"),
        Field("status_raw", "订单状态"),
        Field("pay_time", "支付时间", "time"),
        Field("pay_channel", "支付通道"),
        Field("is_first_recharge_raw", "是否首充"),
        Field("register_time", "注册时间", "time"),
    ),
)

BET = Source(
    name="bet",
    hint="投注",
    day_field="bet_date",
    key=("bet_id", "user_id", "biz_date"),
    version_times=(),
    fields=(
        Field("bet_date", "日期", "day"),
        Field("bet_id", "ID", "id"),
        Field("channel_source", "渠道来源"),
        Field("user_id", "用户ID", "id"),
        Field("user_phone", "用户手机号"),
        Field("game_type", "游戏类型"),
        Field("platform_name", "平台名称"),
        Field("sub_game_name", "子游戏名称"),
        Field("currency", "币种"),
        Field("bet_amt_raw", "投注金额", "amount"),
        Field("payout_amt_raw", "派彩金额", "amount"),
        Field("profit_amt_raw", "会员盈亏", "amount"),
    ),
)

WITHDRAW = Source(
    name="withdraw",
    hint="提现",
    day_field="finish_time",
    key=("withdraw_id",),
    version_times=("finish_time", "submit_time", "apply_time"),
    fields=(
        Field("withdraw_id", "提现ID", "id"),
        Field("user_id", "用户ID", "id"),
        Field("channel_source", "渠道来源"),
        Field("withdraw_order_id", "提现订单号", "id"),
        Field("platform_order_id", "平台订单号", "id"),
        Field("withdraw_amt_raw", "提现金额", "amount"),
        Field("first_withdraw_raw", "首次提现"),
        Field("fee_amt_raw", "手续费", "amount"),
        Field("arrival_amt_raw", "到账金额", "amount"),
        Field("status_raw", "订单状态"),
        Field("reject_reason", "拒绝原因", "quoted"),
        Field("withdraw_info", "提现信息", "quoted"),
        Field("pay_channel", "付款通道"),
        Field("apply_time", "申请时间", "time"),
        Field("submit_time", "提交时间", "time"),
        Field("finish_time", "完成时间", "time"),
    ),
)

BONUS = Source(
    name="bonus",
    hint="彩金",
    day_field="claim_time",
    key=(),
    version_times=(),
    fields=(
        Field("user_id", "用户UID", "id"),
        Field("bonus_amt_raw", "彩金金额", "amount"),
        Field("claim_time", "领取时间", "time"),
        Field("bonus_type", "彩金类型"),
        Field("register_time", "注册时间", "time"),
        Field("register_ip", "注册IP"),
        Field("first_recharge_time", "首充时间", "time"),
        Field("channel_id", "渠道号ID"),
    ),
)

SOURCES = (USER, RECHARGE, BET, WITHDRAW, BONUS)
ACTIVITY_SOURCES = (RECHARGE, WITHDRAW, BET, BONUS)
ORDER_SOURCES = (RECHARGE, WITHDRAW)
# Required sources: labels would be misleading if any of these were missing.
CORE_SOURCES = (USER, RECHARGE, BET, WITHDRAW)


def get_source_names(sources: Iterable[Source]) -> list[str]:
    return [source.name for source in sources]


def get_sources_by_name(names: Iterable[str]) -> tuple[Source, ...]:
    """Return the named sources in ``SOURCES`` order. Raise ``ValueError`` for unknown names."""
    requested_names = set(names)
    if unknown := requested_names - set(get_source_names(SOURCES)):
        raise ValueError(
            f"unknown sources {sorted(unknown)}; choose from {get_source_names(SOURCES)}"
        )
    return tuple(source for source in SOURCES if source.name in requested_names)
