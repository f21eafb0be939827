SELECT province_id, province_name, month_label AS month, count(DISTINCT district_id) AS districts,
       coalesce(sum(total) FILTER (case_id BETWEEN 1 AND 3), 0)::BIGINT AS closecontact,
       coalesce(sum(total) FILTER (case_id BETWEEN 4 AND 6), 0)::BIGINT AS probable,
       coalesce(sum(total) FILTER (case_id BETWEEN 7 AND 9), 0)::BIGINT AS suspect,
       coalesce(sum(total) FILTER (case_id NOT BETWEEN 1 AND 9), 0)::BIGINT AS other
FROM stored_monthly
LEFT JOIN stored_districts USING (district_id)
LEFT JOIN stored_provinces USING (province_id)
GROUP BY ALL
