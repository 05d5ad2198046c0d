SELECT DISTINCT l.customer_id, loc.location_id, loc.country_code, loc.postal_code, loc.place_name,
       loc.admin_name1, loc.admin_code1, loc.admin_name2, loc.admin_code2, loc.admin_name3, loc.admin_code3,
       loc.latitude, loc.longitude, loc.accuracy
FROM customer_locations l JOIN locations loc ON l.location_id = loc.location_id
