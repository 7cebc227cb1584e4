"""Platform status values and label values used by reports. All values are compared by exact match."""

# Deposit ("recharge") order statuses.
RECHARGE_PAID = "充值成功"
RECHARGE_PENDING = "支付中"
RECHARGE_FAILED = "充值失败"

# Withdrawal statuses.
WITHDRAW_PAID = "三方付款成功"
WITHDRAW_FAILED = "三方付款失败"
WITHDRAW_REJECTED = "审核拒绝"

# Account statuses.
ACCOUNT_NORMAL = "正常"
ACCOUNT_FROZEN = "冻结"
ACCOUNT_DISABLED = "停用"

# Risk team review outcomes.
REVIEW_CLEAN = "clean"
REVIEW_ABUSES = ("bot", "bonus_hunter", "ring")

# Values of state_4, the churn state.
NOT_ACTIVATED = "未激活"
RECHARGE_ONLY = "只充不玩"
BET_ONLY = "只玩不充"
HEALTHY = "健康稳定"
CHURNED = "已流失"
HIGH_RISK = "高危流失"
SLOWING = "变慢预警"
CHURN_STATES = (
    NOT_ACTIVATED,
    RECHARGE_ONLY,
    BET_ONLY,
    HEALTHY,
    CHURNED,
    HIGH_RISK,
    SLOWING,
)

# Values of lifecycle_tag.
NEW_NO_RECHARGE = "新注册未充值"
NEVER_RECHARGED = "注册未首充"
RECHARGED_ONCE = "首充未复充"
HIGH_VALUE = "高价值用户"
ACTIVE = "活跃用户"
DORMANT = "沉默用户"
LOST = "流失用户"

# Values of sub_state.
STOPPED_RECHARGING = "还玩但不充"
STOPPED_BETTING = "还充但不玩"

# Values of reason_code.
BOTH_DECLINING = "双衰减"
BETTING_DECLINING = "投注衰减"
RECHARGING_DECLINING = "充值衰减"
STABLE = "稳定"

# Values of funding_type.
CASHING_OUT = "资金回收型"
NORMAL_CYCLE = "正常循环"

# Values of pay_friction_tag.
ACUTE_FRICTION = "支付摩擦-急"
PERSISTENT_FRICTION = "支付摩擦-持续"
NO_FRICTION = "支付正常"

# Values of profit_reason_tag.
LOSS_DRIVEN = "亏损型衰减"
LEAVING_WITH_WINNINGS = "盈利型退出/回收"
VOLATILE = "高波动型"
NATURAL_DECLINE = "均衡型自然衰减"
