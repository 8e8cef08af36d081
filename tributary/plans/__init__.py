"""Named jobs: each takes a Spark session and the folder holding the tables and returns a DataFrame.

Modules: ``clicks`` (page_views), ``logins`` (login_events), ``sensors``
(sensor_lines), ``text`` (text_lines), ``topics`` (topic_records), ``lists``
(id_lists), and ``streams`` (the streaming jobs run to completion over the tables).
"""
