-- Condition name and extreme flag of the hourly-feed codes 1 to 27.
SELECT * FROM (VALUES
 (1.0, 'Clear', false), (2.0, 'Fair', false), (3.0, 'Cloudy', false), (4.0, 'Overcast', false),
 (5.0, 'Fog', true), (6.0, 'Freezing Fog', true), (7.0, 'Light Rain', false), (8.0, 'Rain', false),
 (9.0, 'Heavy Rain', true), (10.0, 'Freezing Rain', true), (11.0, 'Heavy Freezing Rain', true),
 (12.0, 'Sleet', true), (13.0, 'Heavy Sleet', true), (14.0, 'Light Snowfall', false),
 (15.0, 'Snowfall', true), (16.0, 'Heavy Snowfall', true), (17.0, 'Rain Shower', false),
 (18.0, 'Heavy Rain Shower', true), (19.0, 'Sleet Shower', true), (20.0, 'Heavy Sleet Shower', true),
 (21.0, 'Snow Shower', false), (22.0, 'Heavy Snow Shower', true), (23.0, 'Lightning', true),
 (24.0, 'Hail', true), (25.0, 'Thunderstorm', true), (26.0, 'Heavy Thunderstorm', true),
 (27.0, 'Storm', true)) t(code, condition, extreme)
