-- Database, host and release of each instance at its latest startup.
SELECT DISTINCT dbid, instance_number, db_name, host_name, instance_name, version, startup_time
FROM db_instances d
WHERE startup_time = (SELECT max(startup_time) FROM db_instances x
                      WHERE x.dbid = d.dbid AND x.instance_number = d.instance_number)
