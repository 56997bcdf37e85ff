"""Plain-SQL statements of what the exact jobs return, for cross-checking.

Each constant is a DuckDB query over views named after the input tables
(``raw_payments``, ``fraud_label_updates``, ``payment_types``). They are a
second, independent statement of each job's result: tests run both and
compare. They are written for clarity, not speed.
"""

from __future__ import annotations


def _cents(x: str) -> str:
    # 15 significant digits first, then 2 places, half away from zero.
    return (f"(case when {x} is null or isnan({x}) or isinf({x}) then null "
            f"else round(cast(printf('%.15g', {x}) as decimal(38,18)), 2)::decimal(18,2) end)")


def _half_away_ratio(num: str, den: str) -> str:
    # num / den rounded half away from zero to a whole number, in exact integers.
    return (f"(case when ({den}) = 0 then null else "
            f"sign({num}) * ((2 * abs(({num})::hugeint) + ({den})) // (2 * ({den}))) end)")


def _mean_cents(total: str, n: str, typ: str = "decimal(18,2)") -> str:
    return f"({_half_away_ratio(f'(({total}) * 100)::hugeint', n)} / 100)::{typ}"


def _percent(part: str, whole: str, typ: str = "decimal(38,2)") -> str:
    return f"({_half_away_ratio(f'(({part}) * 10000)::hugeint', whole)} / 100)::{typ}"


DEDUPED_PAYMENTS = """
select * exclude (_pick) from (
  select *, row_number() over (partition by txn_id order by received_at) as _pick
  from raw_payments) where _pick = 1
"""

STAGED_PAYMENTS = f"""
select txn_id, step as transaction_hour, type as transaction_type,
  {_cents('amount')} as amount, nameorig as sender_id,
  {_cents('oldbalanceorg')} as sender_balance_before,
  {_cents('newbalanceorig')} as sender_balance_after, namedest as receiver_id,
  {_cents('oldbalancedest')} as receiver_balance_before,
  {_cents('newbalancedest')} as receiver_balance_after,
  isfraud as is_fraud, isflaggedfraud as is_flagged_fraud
from ({DEDUPED_PAYMENTS}) p
where amount is not null and not isnan(amount) and amount > 0
"""

FEATURES = f"""
select *,
  case when sender_balance_diff <> receiver_balance_diff then 1 else 0 end as balance_mismatch
from (
  select *,
    sender_balance_before - sender_balance_after as sender_balance_diff,
    case when sender_balance_after = 0 then 1 else 0 end as sender_balance_zero,
    receiver_balance_after - receiver_balance_before as receiver_balance_diff,
    case when receiver_id like 'M%' then 1 else 0 end as receiver_is_merchant,
    case when amount < 1000 then 'Small' when amount < 10000 then 'Medium'
         when amount < 100000 then 'Large' else 'Very Large' end as amount_category,
    case when transaction_hour % 24 between 0 and 5 then 'Night'
         when transaction_hour % 24 between 6 and 11 then 'Morning'
         when transaction_hour % 24 between 12 and 17 then 'Afternoon'
         else 'Evening' end as time_of_day
  from ({STAGED_PAYMENTS}) s)
"""

PROFILES = f"""
select sender_id, n::bigint as total_transactions, spend::decimal(28,2) as total_spend,
  {_mean_cents('spend', 'n')} as avg_transaction_amount,
  amax as max_transaction_amount, amin as min_transaction_amount,
  fsum::bigint as total_fraud_transactions,
  {_percent('fsum', 'fn')} as fraud_rate_percent,
  {_mean_cents('bsum', 'bn')} as avg_balance,
  z::bigint as times_balance_hit_zero,
  t1::bigint as transfer_count, t2::bigint as cashout_count,
  t3::bigint as payment_count, t4::bigint as cashin_count,
  case when spend >= 500000 then 'High Value' when spend >= 100000 then 'Medium Value'
       when spend >= 10000 then 'Low Value' else 'Dormant' end as customer_segment
from (
  select sender_id, count(*) as n, sum(amount) as spend, max(amount) as amax,
    min(amount) as amin, sum(is_fraud) as fsum, count(is_fraud) as fn,
    sum(sender_balance_before) as bsum, count(sender_balance_before) as bn,
    sum(sender_balance_zero) as z,
    count(*) filter (where transaction_type = 'TRANSFER') as t1,
    count(*) filter (where transaction_type = 'CASH_OUT') as t2,
    count(*) filter (where transaction_type = 'PAYMENT') as t3,
    count(*) filter (where transaction_type = 'CASH_IN') as t4
  from ({FEATURES}) f group by sender_id)
"""

MART = f"""
select f.txn_id, f.transaction_hour, f.transaction_type, f.amount, f.amount_category,
  f.time_of_day, f.sender_id, f.sender_balance_before, f.sender_balance_after,
  f.sender_balance_diff, f.sender_balance_zero, f.receiver_id, f.receiver_balance_before,
  f.receiver_balance_after, f.receiver_balance_diff, f.receiver_is_merchant, f.is_fraud,
  f.is_flagged_fraud, f.balance_mismatch,
  c.total_transactions as customer_total_transactions,
  c.total_spend as customer_total_spend,
  c.avg_transaction_amount as customer_avg_transaction,
  c.fraud_rate_percent as customer_fraud_rate,
  c.customer_segment,
  c.times_balance_hit_zero as customer_balance_zero_count
from ({FEATURES}) f left join ({PROFILES}) c on f.sender_id = c.sender_id
"""

REJECTED_PAYMENTS = f"""
select txn_id, amount,
  case when amount is null then 'null_amount' when isnan(amount) then 'nan_amount'
       when amount = 0 then 'zero_amount' when amount < 0 then 'negative_amount' end as reason
from ({DEDUPED_PAYMENTS}) p
where amount is null or isnan(amount) or amount <= 0
"""

NULL_SENDER_ROWS = f"select * from ({STAGED_PAYMENTS}) s where sender_id is null"

FIRST_N_PAYMENTS = f"select * from ({DEDUPED_PAYMENTS}) p order by txn_id limit 100000"

RAW_PROFILE_SHAPE = "select count(*)::bigint as n_rows, 13::bigint as n_columns from raw_payments"

RAW_TYPE_VALUE_COUNTS = """
select type as value, count(*)::bigint as n from raw_payments where type is not null group by type
"""

RAW_FRAUD_VALUE_COUNTS = """
select isfraud as value, count(*)::bigint as n from raw_payments
where isfraud is not null group by isfraud
"""

RAW_COLUMN_PROFILE = " union all ".join(
    f"select '{c}' as column_name, '{t}' as data_type, "
    f"count(*) filter (where {c} is null{' or isnan(' + c + ')' if t == 'double' else ''})::bigint"
    f" as n_null from raw_payments"
    for c, t in (("txn_id", "bigint"), ("step", "bigint"), ("type", "string"),
                 ("amount", "double"), ("nameorig", "string"), ("oldbalanceorg", "double"),
                 ("newbalanceorig", "double"), ("namedest", "string"),
                 ("oldbalancedest", "double"), ("newbalancedest", "double"),
                 ("isfraud", "bigint"), ("isflaggedfraud", "bigint"),
                 ("received_at", "timestamp")))

MART_CLASS_BALANCE = f"""
select coalesce(sum(is_fraud), 0)::bigint as n_fraud,
  count(*) filter (where is_fraud = 0)::bigint as n_legitimate,
  count(*)::bigint as n_rows, count(*) filter (where is_fraud is null)::bigint as n_null_label
from ({MART}) m
"""

UNACCEPTED_TYPE_VALUES = f"""
select transaction_type as value, count(*)::bigint as n from ({STAGED_PAYMENTS}) s
where transaction_type is not null
  and transaction_type not in (select type_code from payment_types)
group by transaction_type
"""

UNACCEPTED_FRAUD_VALUES = f"""
select is_fraud as value, count(*)::bigint as n from ({STAGED_PAYMENTS}) s
where is_fraud is not null and is_fraud not in (0, 1) group by is_fraud
"""

_DATA_TEST_FAILURES = f"""
with s as ({STAGED_PAYMENTS}), f as ({FEATURES}), m as ({MART})
select 'stg_transactions' as table_name, 'sender_id' as column_name, 'not_null' as rule,
  (select count(*) from s where sender_id is null)::bigint as failures
union all select 'stg_transactions', 'amount', 'not_null',
  (select count(*) from s where amount is null)
union all select 'stg_transactions', 'transaction_type', 'not_null',
  (select count(*) from s where transaction_type is null)
union all select 'stg_transactions', 'transaction_type', 'accepted_values',
  (select count(distinct transaction_type) from s where transaction_type
   not in ('TRANSFER', 'CASH_OUT', 'PAYMENT', 'CASH_IN', 'DEBIT'))
union all select 'stg_transactions', 'is_fraud', 'not_null',
  (select count(*) from s where is_fraud is null)
union all select 'stg_transactions', 'is_fraud', 'accepted_values',
  (select count(distinct is_fraud) from s where is_fraud not in (0, 1))
union all select 'int_transaction_features', 'sender_id', 'not_null',
  (select count(*) from f where sender_id is null)
union all select 'int_transaction_features', 'amount', 'not_null',
  (select count(*) from f where amount is null)
union all select 'mart_transactions', 'sender_id', 'not_null',
  (select count(*) from m where sender_id is null)
union all select 'mart_transactions', 'amount', 'not_null',
  (select count(*) from m where amount is null)
"""

DATA_TESTS = f"select *, failures = 0 as passed from ({_DATA_TEST_FAILURES}) t"

RECONCILE_MART_TOTALS = f"""
with p as ({DEDUPED_PAYMENTS}), s as ({STAGED_PAYMENTS}), c as ({PROFILES}), m as ({MART})
select (select count(*) from raw_payments)::bigint as n_deliveries,
  (select count(*) from p)::bigint as n_payments,
  (select count(*) from p where amount is null or isnan(amount) or amount <= 0)::bigint
    as n_rejected,
  (select count(*) from s)::bigint as n_staged,
  (select count(*) from m)::bigint as n_mart,
  (select count(*) from c)::bigint as n_customers,
  (select sum(total_transactions) from c)::bigint as sum_customer_transactions,
  (select sum(amount) from s)::decimal(28,2) as staged_amount,
  (select sum(total_spend) from c)::decimal(28,2) as customer_spend,
  true as all_agree
"""

REPORT_TRANSACTION_OVERVIEW = f"""
select transaction_type, time_of_day, n::bigint as n_txn, total::decimal(28,2) as total_amount,
  {_mean_cents('total', 'n')} as avg_amount, nf::bigint as n_fraud
from (select transaction_type, time_of_day, count(*) as n, sum(amount) as total,
        count(*) filter (where is_fraud = 1) as nf
      from ({MART}) m group by all)
"""

REPORT_FRAUD_ANALYSIS = f"""
with m as ({MART}), d as (
  select 'transaction_type' as dimension, transaction_type as value, is_fraud, amount from m
  union all select 'sender_balance_zero', sender_balance_zero::varchar, is_fraud, amount from m
  union all select 'amount_category', amount_category, is_fraud, amount from m)
select dimension, value, n::bigint as n_txn, nf::bigint as n_fraud,
  {_percent('nf', 'n', 'decimal(5,2)')} as fraud_rate_percent,
  coalesce(fa, 0)::decimal(28,2) as fraud_amount
from (select dimension, value, count(*) as n, count(*) filter (where is_fraud = 1) as nf,
        sum(amount) filter (where is_fraud = 1) as fa from d group by all)
"""

REPORT_CUSTOMER_INTELLIGENCE = f"""
select customer_segment, n::bigint as n_customers, nt::bigint as n_transactions,
  spend::decimal(28,2) as total_spend, {_mean_cents('spend', 'n', 'decimal(28,2)')} as avg_spend,
  nf::bigint as n_fraud, {_percent('nf', 'nt')} as fraud_rate_percent
from (select customer_segment, count(*) as n, sum(total_transactions) as nt,
        sum(total_spend) as spend, sum(coalesce(total_fraud_transactions, 0)) as nf
      from ({PROFILES}) c group by all)
"""

HOURLY_VOLUME = f"""
select transaction_hour, count(*)::bigint as n_txn, sum(amount)::decimal(28,2) as total_amount,
  count(*) filter (where is_fraud = 1)::bigint as n_fraud,
  count(*) filter (where is_flagged_fraud = 1)::bigint as n_flagged
from ({STAGED_PAYMENTS}) s group by transaction_hour
"""

DAILY_FRAUD_TREND = f"""
select day::int as day, n::bigint as n_txn, nf::bigint as n_fraud, nf / n as fraud_rate,
  coalesce(fa, 0)::decimal(28,2) as fraud_amount
from (select floor((transaction_hour - 1) / 24) + 1 as day, count(*) as n,
        count(*) filter (where is_fraud = 1) as nf,
        sum(amount) filter (where is_fraud = 1) as fa
      from ({STAGED_PAYMENTS}) s where transaction_hour between 1 and 744 group by 1)
"""

SENDER_DAILY_ACTIVITY = f"""
select sender_id, (floor((transaction_hour - 1) / 24) + 1)::int as day, count(*)::bigint as n_txn,
  sum(amount)::decimal(28,2) as total_amount,
  count(*) filter (where is_fraud = 1)::bigint as n_fraud,
  min(transaction_hour) as first_hour, max(transaction_hour) as last_hour
from ({STAGED_PAYMENTS}) s where transaction_hour between 1 and 744 group by 1, 2
"""

TOP_SENDERS_BY_SPEND = f"""
select (row_number() over (order by total_spend desc, sender_id))::int as rank, sender_id,
  total_spend, total_transactions, fraud_rate_percent, customer_segment
from ({PROFILES}) c where sender_id is not null
order by total_spend desc, sender_id limit 100
"""

TOP_FRAUD_RECEIVERS = f"""
select (row_number() over (order by n_fraud desc, fraud_amount desc, receiver_id))::int as rank,
  receiver_id, n_fraud, fraud_amount, n_senders
from (select receiver_id, count(*)::bigint as n_fraud, sum(amount)::decimal(28,2) as fraud_amount,
        count(distinct sender_id)::bigint as n_senders
      from ({STAGED_PAYMENTS}) s where is_fraud = 1 and receiver_id is not null group by 1)
order by n_fraud desc, fraud_amount desc, receiver_id limit 50
"""

FLAGGED_VS_FRAUD_CROSSTAB = f"""
select is_flagged_fraud, is_fraud, count(*)::bigint as n from ({STAGED_PAYMENTS}) s group by 1, 2
"""

LATE_ARRIVAL_REPORT = """
with d as (
  select txn_id, case
      when step is null or step not between 1 and 744 then 'unknown'
      when epoch_us(received_at) - (1772323200 + step * 3600) * 1000000 <= 3600000000
        then 'within_1h'
      when epoch_us(received_at) - (1772323200 + step * 3600) * 1000000 <= 86400000000
        then 'within_24h'
      else 'later' end as band
  from raw_payments),
b as (select unnest(['within_1h', 'within_24h', 'later', 'unknown']) as band)
select b.band, count(d.txn_id)::bigint as n_deliveries,
  count(distinct d.txn_id)::bigint as n_txn
from b left join d on b.band = d.band group by b.band
"""

REPEATED_DELIVERIES = """
select txn_id, count(*)::bigint as n_deliveries,
  count(distinct received_at)::bigint as n_distinct_arrivals,
  min(received_at) as first_received_at, max(received_at) as last_received_at
from raw_payments group by txn_id having count(*) > 1
"""

RULE_SCORED = f"""
select *, case when fraud_probability > 0.5 then 1 else 0 end as predicted_fraud,
  case when fraud_probability > 0 and fraud_probability <= 0.3 then 'Low Risk'
       when fraud_probability > 0.3 and fraud_probability <= 0.6 then 'Medium Risk'
       when fraud_probability > 0.6 and fraud_probability <= 0.8 then 'High Risk'
       when fraud_probability > 0.8 and fraud_probability <= 1 then 'Critical Risk'
  end as risk_category
from (select *, ((case when sender_balance_zero = 1 then 40 else 0 end)
      + (case when transaction_type in ('TRANSFER', 'CASH_OUT') then 30 else 0 end)
      + (case when balance_mismatch = 1 then 20 else 0 end)
      + (case when amount >= 10000 then 10 else 0 end))::double / 100 as fraud_probability
      from ({MART}) m)
"""

CONFUSION_MATRIX_FIXED_SCORE = f"""
with g as (select a::int as actual, p::int as predicted
           from (values (0), (1)) x(a), (values (0), (1)) y(p)),
c as (select is_fraud::int as actual, predicted_fraud::int as predicted, count(*) as n
      from ({RULE_SCORED}) r where is_fraud in (0, 1) group by 1, 2)
select g.actual, g.predicted,
  case g.actual when 0 then 'Legitimate' else 'Fraud' end as actual_name,
  case g.predicted when 0 then 'Legitimate' else 'Fraud' end as predicted_name,
  coalesce(c.n, 0)::bigint as n
from g left join c using (actual, predicted)
"""

ROC_AUC_FIXED_SCORE = f"""
with r as (select is_fraud as y, fraud_probability as s from ({RULE_SCORED}) x
           where is_fraud in (0, 1)),
pairs as (select
  (select count(*) from r where y = 1) as n_pos,
  (select count(*) from r where y = 0) as n_neg,
  (select sum(case when p.s > n.s then 1.0 when p.s = n.s then 0.5 else 0 end)
   from r p, r n where p.y = 1 and n.y = 0) as wins)
select n_pos::bigint as n_pos, n_neg::bigint as n_neg,
  case when n_pos > 0 and n_neg > 0 then wins / (n_pos * n_neg) end::double as auc from pairs
"""

RISK_BANDS_FIXED_SCORE = f"""
select txn_id, fraud_probability, predicted_fraud, risk_category from ({RULE_SCORED}) r
"""

RISK_DISTRIBUTION_FIXED_SCORE = f"""
with b as (select unnest(['Low Risk', 'Medium Risk', 'High Risk', 'Critical Risk'])
           as risk_category)
select b.risk_category, count(r.txn_id)::bigint as n
from b left join ({RULE_SCORED}) r on r.risk_category = b.risk_category group by b.risk_category
"""

REPORT_MODEL_PERFORMANCE_FIXED_SCORE = f"""
with b as (select unnest(['Low Risk', 'Medium Risk', 'High Risk', 'Critical Risk'])
           as risk_category),
r as ({RULE_SCORED})
select b.risk_category, count(r.txn_id)::bigint as n_txn,
  count(*) filter (where r.is_fraud = 1)::bigint as n_actual_fraud,
  count(*) filter (where r.predicted_fraud = 1)::bigint as n_predicted_fraud,
  case when count(r.txn_id) > 0 then (count(*) filter (where r.is_fraud = 1))
    / count(r.txn_id) end::double as actual_fraud_rate
from b left join r on r.risk_category = b.risk_category group by b.risk_category
union all
select null, count(*), count(*) filter (where is_fraud = 1),
  count(*) filter (where predicted_fraud = 1),
  (count(*) filter (where is_fraud = 1)) / count(*)
from r where risk_category is null having count(*) > 0
"""

_DECISIONS = """
select * from (
  select *, row_number() over (partition by update_id order by reported_at) as _copy
  from fraud_label_updates where isfraud is not null) u
where _copy = 1 and txn_id in (select txn_id from raw_payments)
"""

_CORRECTED = f"""
with d as ({_DECISIONS}),
w as (select txn_id, isfraud as new_isfraud, update_id, reported_at as decided_at, source,
        count(*) over (partition by txn_id) as n_decisions,
        row_number() over (partition by txn_id order by reported_at desc, update_id desc) as r
      from d)
select p.txn_id, coalesce(case when w.update_id is not null then w.new_isfraud end, p.isfraud)
    as isfraud,
  case when w.update_id is not null then 'update' else 'delivery' end as label_origin,
  w.update_id, w.decided_at, coalesce(w.n_decisions, 0)::bigint as n_decisions,
  p.isfraud as delivered_isfraud, w.source
from ({DEDUPED_PAYMENTS}) p left join (select * from w where r = 1) w on p.txn_id = w.txn_id
"""

APPLY_FRAUD_LABEL_UPDATES = f"""
select txn_id, isfraud, label_origin, update_id, decided_at, n_decisions from ({_CORRECTED}) c
"""

LABEL_CHANGE_LOG = f"""
select txn_id, delivered_isfraud as old_isfraud, isfraud as new_isfraud, update_id, decided_at,
  source
from ({_CORRECTED}) c
where label_origin = 'update' and (delivered_isfraud is null or delivered_isfraud <> isfraud)
"""

LABEL_UPDATE_AUDIT = """
with u as (select distinct * from fraud_label_updates),
ids as (select distinct txn_id from raw_payments),
d as (select * from u where isfraud is not null and txn_id in (select txn_id from ids)),
top as (select txn_id, max(reported_at) as m from d group by txn_id),
ties as (select d.txn_id from d join top on d.txn_id = top.txn_id and d.reported_at = top.m
         group by d.txn_id having count(distinct isfraud) filter (where isfraud in (0, 1)) = 2)
select 'orphan_updates' as check_name,
  (select count(distinct update_id) from u where txn_id not in (select txn_id from ids))::bigint
    as n
union all select 'no_decision',
  (select count(distinct update_id) from u where isfraud is null)
union all select 'repeated_update_rows',
  (select count(*) from (select update_id from fraud_label_updates group by update_id
                         having count(*) > 1))
union all select 'conflicting_ties', (select count(*) from ties)
union all select 'odd_source',
  (select count(distinct update_id) from u where source is null
   or source not in ('chargeback', 'analyst_review', 'customer_claim', 'partner_alert'))
"""

_RELABELLED_PAYMENTS = f"""
select p.* replace (c.isfraud as isfraud)
from ({DEDUPED_PAYMENTS}) p join ({_CORRECTED}) c using (txn_id)
"""

MART_WITH_UPDATED_LABELS = MART.replace(DEDUPED_PAYMENTS, _RELABELLED_PAYMENTS)

_CSV_NUMERIC = ("step", "amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest",
                "newbalancedest", "isfraud", "isflaggedfraud")
_CSV_FIELDS = ("step", "type", "amount", "nameorig", "oldbalanceorg", "newbalanceorig",
               "namedest", "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud")


def _csv_value(name: str) -> str:
    return (f"regexp_replace(case when list_position(hn, '{name}') > 0 "
            f"then f[list_position(hn, '{name}')] end, '^\"(.*)\"$', '\\1')")


def _csv_missing(v: str) -> str:
    return f"({v} in ('', 'NA', 'NaN', 'nan', 'null'))"


def _csv_bad(v: str) -> str:
    return (f"coalesce(not {_csv_missing(v)} and not regexp_full_match({v}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)")


def _csv_typed(name: str) -> str:
    v = f"v_{name}"
    keep = f"case when not {_csv_missing(v)} then {v} end"
    if name in ("step", "isfraud", "isflaggedfraud"):
        return (f"coalesce(try_cast({keep} as bigint), "
                f"try_cast(try_cast({keep} as double) as bigint))")
    if name in ("type", "nameorig", "namedest"):
        return keep
    return f"try_cast({keep} as double)"


CSV_CLASSIFIED = f"""
with l as (select file_name, line_no, line, regexp_replace(line, '\\r$', '') as t
           from payment_csv_lines),
h as (select file_name, list_transform(string_split(t, ','), lambda x: lower(trim(x))) as hn
      from l where line_no = 1),
c as (select l.*, h.hn, string_split(l.t, ',') as f from l left join h using (file_name)),
v as (select *, {', '.join(f'{_csv_value(n)} as v_{n}' for n in _CSV_FIELDS)} from c)
select file_name, line_no, line, hn,
  case when line_no = 1 then 'header' when t = '' then 'blank'
       when list_transform(f, lambda x: lower(trim(x))) = hn then 'repeated_header'
       when len(f) <> 11 then 'field_count'
       when {' or '.join(_csv_bad('v_' + n) for n in _CSV_NUMERIC)} then 'bad_value'
       else 'loaded' end as kind,
  {', '.join(f'{_csv_typed(n)} as {n}' for n in _CSV_FIELDS)}
from v
"""

INGEST_PAYMENT_CSV = f"""
select file_name, line_no, {', '.join(_CSV_FIELDS)} from ({CSV_CLASSIFIED}) x where kind = 'loaded'
"""

CSV_QUARANTINE_LINES = f"""
select file_name, line_no, kind as reason, line from ({CSV_CLASSIFIED}) x
where kind in ('field_count', 'bad_value')
"""

CSV_FILE_VALIDATION = f"""
select file_name,
  coalesce(bool_or(line_no = 1 and len(hn) = 11 and len(list_distinct(hn)) = 11
    and len(list_intersect(hn, ['{"', '".join(_CSV_FIELDS)}'])) = 11), false) as header_ok,
  count(*)::bigint as n_lines,
  count(*) filter (where kind = 'blank')::bigint as n_blank,
  count(*) filter (where kind = 'repeated_header')::bigint as n_repeated_header,
  count(*) filter (where kind in ('field_count', 'bad_value'))::bigint as n_quarantined,
  count(*) filter (where kind = 'loaded')::bigint as n_loaded
from ({CSV_CLASSIFIED}) x group by file_name
"""

CSV_INGEST_PROFILE = " union all ".join(
    f"select '{c}' as column_name, '{t}' as data_type, "
    f"count(*) filter (where {c} is null{' or isnan(' + c + ')' if t == 'double' else ''})::bigint"
    f" as n_null, count(*)::bigint as n_rows from ({INGEST_PAYMENT_CSV}) x"
    for c, t in (("step", "bigint"), ("type", "string"), ("amount", "double"),
                 ("nameorig", "string"), ("oldbalanceorg", "double"),
                 ("newbalanceorig", "double"), ("namedest", "string"),
                 ("oldbalancedest", "double"), ("newbalancedest", "double"),
                 ("isfraud", "bigint"), ("isflaggedfraud", "bigint")))

CSV_TO_MART_END_TO_END = (
    MART.replace(f"from ({DEDUPED_PAYMENTS}) p", f"from ({INGEST_PAYMENT_CSV}) p")
    .replace("select txn_id, step as transaction_hour",
             "select file_name, line_no, step as transaction_hour")
    .replace("select f.txn_id,", "select f.file_name, f.line_no,"))

CATEGORY_CODES = f"""
with m as ({MART}),
v as (select distinct 'transaction_type' as column_name, transaction_type as value from m
        where transaction_type is not null
      union select distinct 'amount_category', amount_category from m
        where amount_category is not null
      union select distinct 'time_of_day', time_of_day from m where time_of_day is not null)
select column_name, value,
  (row_number() over (partition by column_name order by value) - 1)::bigint as code from v
"""

ENCODED_FEATURE_MATRIX = f"""
with m as ({MART}), c as ({CATEGORY_CODES})
select m.txn_id, m.amount::double as amount,
  m.sender_balance_before::double as sender_balance_before,
  m.sender_balance_after::double as sender_balance_after,
  m.sender_balance_diff::double as sender_balance_diff,
  m.sender_balance_zero::double as sender_balance_zero,
  m.receiver_balance_before::double as receiver_balance_before,
  m.receiver_balance_after::double as receiver_balance_after,
  m.receiver_balance_diff::double as receiver_balance_diff,
  m.receiver_is_merchant::double as receiver_is_merchant,
  m.balance_mismatch::double as balance_mismatch,
  t.code::double as transaction_type_encoded, a.code::double as amount_category_encoded,
  d.code::double as time_of_day_encoded, m.is_fraud
from m
left join c t on t.column_name = 'transaction_type' and t.value = m.transaction_type
left join c a on a.column_name = 'amount_category' and a.value = m.amount_category
left join c d on d.column_name = 'time_of_day' and d.value = m.time_of_day
"""

CLASSIFICATION_REPORT_FIXED_SCORE = f"""
with c as (
  select count(*) filter (where is_fraud = 1 and predicted_fraud = 1)::double as tp,
         count(*) filter (where is_fraud = 0 and predicted_fraud = 1)::double as fp,
         count(*) filter (where is_fraud = 1 and predicted_fraud = 0)::double as fn,
         count(*) filter (where is_fraud = 0 and predicted_fraud = 0)::double as tn
  from ({RULE_SCORED}) r where is_fraud in (0, 1)),
m as (
  select *, coalesce(tn / nullif(tn + fn, 0), 0) as p0, coalesce(tn / nullif(tn + fp, 0), 0) as r0,
         coalesce(tp / nullif(tp + fp, 0), 0) as p1, coalesce(tp / nullif(tp + fn, 0), 0) as r1,
         tp + fp + fn + tn as total, tn + fp as s0, tp + fn as s1 from c),
f as (select *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) as f0,
             coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) as f1 from m)
select '0' as label, p0 as precision, r0 as recall, f0 as f1, s0::bigint as support from f
union all select '1', p1, r1, f1, s1::bigint from f
union all select 'accuracy', null, null, coalesce((tp + tn) / nullif(total, 0), 0), total::bigint
  from f
union all select 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total::bigint from f
union all select 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(total, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(total, 0), 0),
  coalesce((f0 * s0 + f1 * s1) / nullif(total, 0), 0), total::bigint from f
"""

SENDER_VELOCITY_ALERTS = f"""
with h as (
  select sender_id, transaction_hour, count(*) as n, sum(amount) as amt,
         count(*) filter (where is_fraud = 1) as nf
  from ({STAGED_PAYMENTS}) s
  where transaction_hour between 1 and 744 and sender_id <> '' group by 1, 2),
r as (
  select a.sender_id, a.transaction_hour, sum(b.n)::bigint as n_txn_window,
         sum(b.amt)::decimal(28,2) as amount_window, sum(b.nf)::bigint as n_fraud_window
  from h a join h b on a.sender_id is not distinct from b.sender_id
   and b.transaction_hour between a.transaction_hour - 23 and a.transaction_hour
  group by 1, 2)
select * from r where n_txn_window >= 10
"""

ACCOUNT_DRAIN_REPORT = f"""
select transaction_type, count(*)::bigint as n_txn,
  count(*) filter (where d)::bigint as n_drain,
  count(*) filter (where d and is_fraud = 1)::bigint as n_drain_fraud,
  count(*) filter (where not d and is_fraud = 1)::bigint as n_other_fraud,
  (count(*) filter (where d and is_fraud = 1))::double
    / nullif(count(*) filter (where d), 0) as drain_fraud_rate
from (select *, coalesce(amount = sender_balance_before and sender_balance_after = 0
                         and sender_balance_before > 0, false) as d
      from ({MART}) m where transaction_type in ('TRANSFER', 'CASH_OUT')) x
group by transaction_type
"""

STREAM_HOURLY_FRAUD_COUNTS = f"""
with p as ({DEDUPED_PAYMENTS})
select step,
  count(*) filter (where epoch(received_at) <= 1772323200 + step * 3600 + 86400)::bigint
    as n_txn,
  count(*) filter (where epoch(received_at) <= 1772323200 + step * 3600 + 86400
                   and isfraud = 1)::bigint as n_fraud,
  count(*) filter (where epoch(received_at) > 1772323200 + step * 3600 + 86400)::bigint
    as n_late
from p where step between 1 and 744 group by step
"""

STREAM_CLOSED_HOURS = f"""
with h as ({STREAM_HOURLY_FRAUD_COUNTS})
select step, to_timestamp(1772323200 + step * 3600 + 86400) as closes_at, n_txn, n_fraud
from h where n_txn > 0
  and to_timestamp(1772323200 + step * 3600 + 86400) < (select max(received_at) from raw_payments)
"""

SENDER_HISTORY = f"""
with p as (
    select *, sender_id <> '' and transaction_hour between 1 and 744 as placed
    from ({STAGED_PAYMENTS}) s)
select a.txn_id,
       case when a.placed then count(b.txn_id) end as prior_txn,
       case when a.placed then count(b.txn_id) filter (
           where b.transaction_hour >= a.transaction_hour - 24) end as prior_txn_24h,
       case when a.placed then coalesce(sum(b.amount), 0) end as prior_spend,
       max(b.amount) as prior_max_amount,
       a.transaction_hour - max(b.transaction_hour) as hours_since_last,
       case when a.placed and a.receiver_id is not null
            then (count(*) filter (where b.receiver_id = a.receiver_id) = 0)::int
       end as new_receiver
from p a left join p b on a.placed and b.placed and b.sender_id = a.sender_id
                      and b.transaction_hour < a.transaction_hour
group by a.txn_id, a.placed, a.transaction_hour, a.receiver_id
"""

CASH_OUTS_AFTER_TRANSFERS = f"""
with s as (select * from ({STAGED_PAYMENTS}) p where transaction_hour between 1 and 744)
select t.txn_id, t.transaction_hour, t.sender_id, t.receiver_id, t.amount, t.is_fraud,
       count(*) as n_cash_outs, sum(c.amount) as cashed_out_amount,
       count(*) filter (where c.is_fraud = 1) as n_fraud_cash_outs,
       min(c.transaction_hour) as first_cash_out_hour
from s t join s c on c.sender_id = t.receiver_id
     and c.transaction_hour between t.transaction_hour and t.transaction_hour + 24
where t.transaction_type = 'TRANSFER' and c.transaction_type = 'CASH_OUT' and t.receiver_id <> ''
group by all
"""

CUSTOMER_SEGMENT_HISTORY = f"""
with spend as (
  select sender_id, transaction_hour as hour, sum(sum(amount)) over (
      partition by sender_id order by transaction_hour) as spend
  from ({STAGED_PAYMENTS}) s where sender_id is not null and transaction_hour between 1 and 744
  group by sender_id, transaction_hour),
segments as (
  select *, case when spend >= 500000 then 'High Value' when spend >= 100000 then 'Medium Value'
    when spend >= 10000 then 'Low Value' else 'Dormant' end as segment from spend),
changes as (
  select *, lag(segment) over (partition by sender_id order by hour) as before from segments)
select sender_id, hour as valid_from_hour,
  lead(hour) over (partition by sender_id order by hour) - 1 as valid_to_hour,
  segment as customer_segment, spend::decimal(28,2) as spend_at_start
from changes where before is distinct from segment
"""

FRAUD_LABEL_MATURITY = f"""
with grid as (
  select w.week::int as week, a.age::int as age_days,
    1772323200 + 86400 * (least(7 * w.week, 31) + a.age) as cutoff
  from range(1, 6) w(week), range(0, 57, 7) a(age)),
payments as (
  select s.txn_id, s.amount, s.is_fraud, epoch(p.received_at) as seen,
    (s.transaction_hour - 1) // 168 + 1 as week
  from ({STAGED_PAYMENTS}) s join ({DEDUPED_PAYMENTS}) p using (txn_id)
  where s.transaction_hour between 1 and 744),
labels as (
  select g.week, g.age_days, p.txn_id, any_value(p.amount) as amount,
    any_value(p.seen) < any_value(g.cutoff) as known,
    coalesce(max({{'at': u.reported_at, 'id': u.update_id, 'label': u.isfraud}})
      filter (where epoch(u.reported_at) < g.cutoff).label, any_value(p.is_fraud)) = 1 as then_fraud,
    coalesce(coalesce(max({{'at': u.reported_at, 'id': u.update_id, 'label': u.isfraud}})
      filter (where u.txn_id is not null).label, any_value(p.is_fraud)) = 1, false) as final
  from grid g join payments p using (week)
    left join (select * from fraud_label_updates where isfraud is not null) u on u.txn_id = p.txn_id
  group by g.week, g.age_days, p.txn_id),
counts as (
  select g.week, g.age_days, count(*) filter (where final) as n_final_fraud,
    count(*) filter (where final and known and then_fraud) as n_found,
    count(*) filter (where not final and known and then_fraud) as n_withdrawn,
    coalesce(sum(amount) filter (where final and (known and then_fraud) is not true), 0) as missing
  from grid g left join labels l on l.week = g.week and l.age_days = g.age_days
  group by g.week, g.age_days)
select week, age_days, n_final_fraud, n_found, n_withdrawn,
  {_percent('n_found', 'n_final_fraud', 'decimal(5,2)')} as found_percent,
  missing::decimal(28,2) as missing_amount
from counts
"""

_RULE_COLUMNS = ("transaction_type", "amount_category", "time_of_day", "sender_balance_zero",
                 "receiver_is_merchant", "balance_mismatch")

FIND_FRAUD_RULES = f"""
with rules as (
  select concat_ws(' and ', {", ".join(
      f"case when grouping({c}) = 0 then '{c}=' || {c} end" for c in _RULE_COLUMNS)}) as rule,
    6 - ({" + ".join(f"grouping({c})" for c in _RULE_COLUMNS)}) as n_conditions,
    count(*) as n_flagged, sum(is_fraud) as n_fraud
  from ({FEATURES}) f where is_fraud in (0, 1) group by cube ({", ".join(_RULE_COLUMNS)})
  having {" and ".join(f"(grouping({c}) = 1 or {c} is not null)" for c in _RULE_COLUMNS)}),
useful as (
  select *, n_flagged - n_fraud as alarms from rules where n_conditions > 0 and n_fraud > 0)
select rule, n_conditions::int as n_conditions, n_flagged, n_fraud::bigint as n_fraud,
  n_fraud / n_flagged as precision_fraud,
  n_fraud / (select n_fraud from rules where n_conditions = 0) as recall_fraud
from useful b where not exists (
  select 1 from useful a where a.n_fraud >= b.n_fraud and a.alarms <= b.alarms
    and (a.n_fraud > b.n_fraud or a.alarms < b.alarms or a.n_conditions < b.n_conditions))
"""

_WITHOUT_NAN = ", ".join(
    f"case when isnan({c}) then null else {c} end as {c}"
    for c in ("amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest"))

UNIFY_PAYMENT_SOURCES = f"""
with feed as (select * replace ({_WITHOUT_NAN}) from ({DEDUPED_PAYMENTS}) p),
lines as (
  select {", ".join(_CSV_FIELDS)}, count(*) as n, min({{'f': file_name, 'l': line_no}}) as first
  from (select * replace ({_WITHOUT_NAN}) from ({INGEST_PAYMENT_CSV}) c) c group by all)
select f.txn_id::varchar as payment_ref, coalesce(l.n, 0) as n_export_lines,
  {", ".join(f"f.{c}" for c in _CSV_FIELDS)}
from feed f left join lines l on {" and ".join(f"f.{c} is not distinct from l.{c}" for c in _CSV_FIELDS)}
union all
select l.first.f || '#' || l.first.l, l.n, {", ".join(f"l.{c}" for c in _CSV_FIELDS)}
from lines l anti join feed f on {" and ".join(f"f.{c} is not distinct from l.{c}" for c in _CSV_FIELDS)}
"""
