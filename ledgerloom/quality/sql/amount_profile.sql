SELECT
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (amount = 0) AS zero_amounts,
    min(money) AS minimum_amount,
    max(money) AS maximum_amount,
    round(((sum(money) * 10000000)::HUGEINT // count(money))::DECIMAL(30) * 0.0000001, 6) AS average_amount,
    count(*) FILTER (money <= 0) AS non_positive_amounts
FROM (SELECT amount, try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money FROM bank_transactions)
