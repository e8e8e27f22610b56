SELECT policy_set_name AS policy_set, authentication_method AS authn_method,
       authentication_protocol AS authn_protocol, coalesce(authorization_rule, '-') AS authz_rule,
       coalesce(authorization_profiles, 'ACCESS-REJECT') AS authz_profile, max(security_group) AS security_group,
       concat(format('{:>8}', CAST(round(avg(response_time)) AS BIGINT)), 'ms') AS rt_avg,
       concat(format('{:>8}', max(response_time)), 'ms') AS rt_max,
       count(*) FILTER (a.passed = 'Pass') AS passed, count(*) FILTER (a.passed = 'Fail') AS failed,
       count(*) AS total,
       (200 * count(*) FILTER (a.passed = 'Fail') + count(*) FILTER (a.passed IN ('Pass', 'Fail')))
           // nullif(2 * count(*) FILTER (a.passed IN ('Pass', 'Fail')), 0) || '%' AS fail_pct
FROM radius_authentications a
WHERE timestamp > TIMESTAMP '2024-01-30 23:59:59' - INTERVAL 30 DAY
GROUP BY policy_set_name, access_service, authentication_method, authentication_protocol, authorization_rule,
         authorization_profiles
