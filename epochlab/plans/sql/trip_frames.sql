SELECT *, line_no - 1 AS frame,
       CASE WHEN lkas_mode IN (0, 1) AND acc_active = 0 THEN 'L0'
            WHEN lkas_mode IN (0, 1) AND acc_active = 1 THEN 'L1'
            ELSE 'L2' END AS automation_level,
       acc_active IS NULL OR lkas_mode IS NULL AS code_missing
FROM telemetry
