"""Limit Spark driver memory usage in jobs with many stages.

Planning and broadcasting for hundreds of stages leaves few live objects, but the JVM grows its heap
to hold the garbage, and the native allocator retains memory freed by the JIT compiler and
terminated threads. Both count against the driver container's memory limit.
"""

from contextlib import suppress
from time import monotonic

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Releasing memory pauses the driver, longer for larger heaps, so cap it at this fraction of runtime.
_MAX_RELEASE_TIME_FRACTION = 0.03

_next_release = 0.0


def release_driver_memory(spark: SparkSession) -> None:
    """Run garbage collection and trim the native heap, unless this was done recently."""
    global _next_release
    start_time = monotonic()
    if start_time < _next_release:
        return
    spark._jvm.System.gc()
    # This command is not available on every JVM and platform.
    with suppress(Py4JJavaError):
        _run_diagnostic_command(spark, "systemTrimNativeHeap")
    _next_release = start_time + (monotonic() - start_time) / _MAX_RELEASE_TIME_FRACTION


def _run_diagnostic_command(spark: SparkSession, name: str) -> None:
    """Run a no-argument ``jcmd`` diagnostic command in the driver JVM."""
    java = spark._jvm.java

    def to_java_array(*values: object) -> JavaArray:
        array = spark.sparkContext._gateway.new_array(java.lang.Object, len(values))
        for i, value in enumerate(values):
            array[i] = value
        return array

    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    # Use reflection: Py4J resolves methods on the concrete class, but only the interface is public.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(mbean_server, to_java_array(mbean_name, name, None, None))
