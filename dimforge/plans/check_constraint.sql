SELECT table_name, strategy FROM load_control
WHERE strategy IS NOT NULL AND strategy NOT IN ('merge', 'truncate_insert')
