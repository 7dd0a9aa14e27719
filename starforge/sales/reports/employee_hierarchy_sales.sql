-- uses: sold_lines
WITH RECURSIVE levels(employee_id, depth, head_id) AS (
    SELECT employee_id, 0, employee_id FROM oltp_employees e
    WHERE NOT EXISTS (FROM oltp_employees m WHERE m.employee_id = e.reports_to)
    UNION ALL
    SELECT e.employee_id, depth + 1, head_id FROM levels l JOIN oltp_employees e ON e.reports_to = l.employee_id
), teams(employee_id, member_id) AS (
    SELECT employee_id, employee_id FROM oltp_employees
    UNION
    SELECT t.employee_id, e.employee_id FROM teams t JOIN oltp_employees e ON e.reports_to = t.member_id
)
SELECT employee_id, depth, head_id, count(*) AS team_size,
       coalesce(sum(revenue) FILTER (member_id = employee_id), 0) AS own_revenue,
       coalesce(sum(revenue), 0) AS team_revenue
FROM teams
LEFT JOIN levels USING (employee_id)
LEFT JOIN (SELECT employee_id AS member_id, sum(revenue) AS revenue FROM sold_lines GROUP BY 1)
    USING (member_id)
GROUP BY ALL
