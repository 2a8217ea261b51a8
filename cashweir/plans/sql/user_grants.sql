SELECT DISTINCT
    translate(user_principal, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_principal, region
FROM region_access
